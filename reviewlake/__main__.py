"""CLI entry point for `python -m reviewlake` and `spark-submit`."""

from reviewlake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
