"""Command-line interface for corpus jobs: ``python -m kilocast.llm <job> <source> [options]``."""

from collections.abc import Sequence

from kilocast import cli
from kilocast.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected corpus job."""
    cli.main(
        argv,
        cli.build_parser(
            [jobs], "python -m kilocast.llm", "Run a job over a text corpus."
        ),
    )


if __name__ == "__main__":
    main()
