"""SQL expression builders for run labels such as ``WMFaces2`` and the names derived from them."""

from voxelmill.functions.columns import lookup
from voxelmill.functions.text import ascii_lower
from voxelmill.protocol import RUN_LABELS, TASK_RUNS

RUN_LABEL_PATTERN = "|".join(RUN_LABELS)


def run_to_task(run: str = "run") -> str:
    """Return SQL for a run's task name, e.g. ``WMFaces`` for ``WMFaces2``."""
    return f"trim(TRAILING '0123456789' FROM {run})"


def run_number(run: str = "run") -> str:
    """Return SQL for a run's number, e.g. 2 for ``WMFaces2`` and null for ``Rest``."""
    return f"try_cast(nullif(regexp_extract({run}, '[0-9]', 0), '') AS int)"


def run_to_folder(run: str = "run") -> str:
    """Return SQL for a run's task folder, e.g. ``wmfaces`` for ``WMFaces2``."""
    return ascii_lower(run_to_task(run))


def run_to_block(run: str = "run") -> str:
    """Return SQL for a run's trial log block name, e.g. ``WMFacesRun2`` for ``WMFaces2`` and null for ``Rest``."""
    return f"concat({run_to_task(run)}, 'Run', {run_number(run)})"


def block_to_run(block: str) -> str:
    """Return SQL for a block's run label, e.g. ``WMFaces2`` for ``WMFacesRun2``, or null if no task run matches."""
    return lookup(block, {f"{run[:-1]}Run{run[-1]}": run for run in TASK_RUNS})


def run_file_path(suffix: str) -> str:
    """Return SQL for the path of a run's text output, ``<session>/<task folder>/<run><suffix>``."""
    return f"concat(session_id, '/', {run_to_folder()}, '/', run, {suffix})"
