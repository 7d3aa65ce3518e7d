"""Entry point for ``python -m shelfmine`` and ``spark-submit``."""

from shelfmine.cli import main

if __name__ == "__main__":
    main()
