"""Small corpora for the tests. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import table_to_rows

DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
# Column names that the operators use internally, within and between their steps.
CLASHING_NAMES = (
    "id row key tile group label size digest first found lines copies count number score kept spans removed weight "
    "component_id _salt _salts _lookup_0 _slice a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "x",
    "É é ß İ",
    "a b c",
    "\x00",
    "😀 😀",
    "a\r\nb\n\nc\n",
]


def sample_folder(scale_factor: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def sample_rows(table: str, *columns: str) -> list[tuple]:
    return table_to_rows(
        pq.read_table(f"{sample_folder()}/{table}.parquet", columns=list(columns))
    )


def run_reference_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def make_arrow_table(
    rows: Sequence[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: pa.Schema = DOCUMENT_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema)).repartition(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CLASHING_NAMES), "map(1, 2) AS a_map"
    )


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def random_prose(rng: random.Random, num_lines: int = 4) -> str:
    syllables = [
        "an",
        "ber",
        "co",
        "del",
        "en",
        "fa",
        "gor",
        "hu",
        "is",
        "lo",
        "mé",
        "ti",
    ]

    def random_sentence() -> str:
        sentence = " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 4)))
            for _ in range(rng.randint(8, 40))
        )
        return sentence.capitalize() + "."

    return "\n".join(random_sentence() for _ in range(num_lines))
