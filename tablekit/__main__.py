"""CLI entry point for ``python -m tablekit`` and spark-submit."""

from tablekit.cli import main

if __name__ == "__main__":
    main()
