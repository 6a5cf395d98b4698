"""CLI entry point for ``python -m carepace`` and ``spark-submit``."""

from carepace.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
