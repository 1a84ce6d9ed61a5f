"""Entry point for ``python -m wattloom`` and ``spark-submit``."""

from wattloom.cli import main

if __name__ == "__main__":
    main()
