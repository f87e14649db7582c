"""Entry point for `python -m txnscore` and `spark-submit`."""

from txnscore.cli import main

if __name__ == "__main__":
    main()
