"""Run a corpus job with ``python -m tripcast.llm JOB DATA_DIR``."""

from tripcast.cli import main
from tripcast.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
