"""Entry point for `python -m packyard` and for spark-submit."""

from packyard.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
