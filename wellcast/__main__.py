"""Entry point for ``python -m wellcast`` and for ``spark-submit``."""

from wellcast.cli import main

if __name__ == "__main__":
    main()
