"""Entry point for ``python -m voxelmill`` and ``spark-submit``."""

from voxelmill.cli import main

main()
