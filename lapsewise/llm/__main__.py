"""Command-line interface: ``python -m lapsewise.llm JOB --input FOLDER --output FOLDER``."""

from lapsewise.cli import main
from lapsewise.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
