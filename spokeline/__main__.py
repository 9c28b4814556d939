"""Entry point for ``python -m spokeline`` and ``spark-submit``."""

from spokeline.cli import main

if __name__ == "__main__":
    main()
