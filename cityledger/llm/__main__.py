from cityledger import cli
from cityledger.llm.jobs import JOBS

cli.main(jobs={job.__name__: job for job in JOBS})
