"""Entry point for ``python -m shiprisk`` and for ``spark-submit``."""

from shiprisk.cli import main

if __name__ == "__main__":
    main()
