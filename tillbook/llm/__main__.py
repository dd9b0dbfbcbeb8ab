"""Entry point for the corpus commands: ``python -m tillbook.llm``."""

from tillbook.cli.main import build_parser, main
from tillbook.llm import cli

if __name__ == "__main__":
    main(parser=build_parser(cli.COMMANDS, "tillbook.llm", cli.__doc__))
