"""CLI entry point. Run ``python -m vadose`` or pass this file to ``spark-submit``."""

from vadose.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
