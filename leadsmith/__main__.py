"""CLI entry point for ``python -m leadsmith`` and spark-submit."""

from leadsmith.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
