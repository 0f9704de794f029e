"""Entry point for ``python -m lakeworks`` and ``spark-submit``."""

from lakeworks.cli import main

if __name__ == "__main__":
    main()
