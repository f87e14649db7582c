"""Entry point for `python -m txnscore.llm` and `spark-submit`."""

from txnscore.llm.cli import main

if __name__ == "__main__":
    main()
