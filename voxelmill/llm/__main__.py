"""``python -m voxelmill.llm <job> --data-dir <corpus> [--save <folder>] [options]``."""

from voxelmill import cli
from voxelmill.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.discover_jobs(jobs))
