"""Run with `python -m slabledger`, or pass this file to `spark-submit`."""

from slabledger.cli import main

if __name__ == "__main__":
    main()
