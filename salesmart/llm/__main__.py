"""CLI entry point for this package's jobs: ``python -m salesmart.llm``."""

from salesmart.cli import main

if __name__ == "__main__":
    main(packages=["llm"])
