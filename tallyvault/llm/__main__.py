"""CLI entry point for the corpus jobs: ``python -m tallyvault.llm <job> --source <folder> ...``."""

from tallyvault.cli import main
from tallyvault.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
