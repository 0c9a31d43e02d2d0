"""Run a job with ``python -m tripcast``, or by passing this file to ``spark-submit``."""

from tripcast.cli import main

if __name__ == "__main__":
    main()
