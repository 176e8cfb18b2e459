"""Entry point for ``python -m firstlook`` and for ``spark-submit``."""

from firstlook.cli import main

if __name__ == "__main__":
    main()
