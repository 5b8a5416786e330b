from cityledger.cli import main

main()
