"""Entry point for ``python -m tallyward.llm`` and ``spark-submit``."""

from tallyward.cli import main
from tallyward.llm.commands import COMMANDS

if __name__ == "__main__":
    main(catalog=COMMANDS, program="tallyward.llm")
