"""CLI entry point. Run ``python -m shelfmark``, or pass this file to ``spark-submit``."""

from shelfmark.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
