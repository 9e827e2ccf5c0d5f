"""Entry point for ``python -m tickcast`` and ``spark-submit``."""

from tickcast.cli import main

if __name__ == "__main__":
    main()
