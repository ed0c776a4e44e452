"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from voxelmill import cli


def test_every_job_is_documented():
    documented_jobs = re.findall(
        r"^- \*\*`(\w+)`",
        (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(),
        re.MULTILINE,
    )
    assert documented_jobs == list(cli.JOBS)
