"""Entry point for ``python -m plinth`` and for spark-submit."""

from plinth.cli import main

if __name__ == "__main__":
    main()
