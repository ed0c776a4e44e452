"""Helpers for inspecting final physical plans after query execution."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from voxelmill.plans import incremental
from voxelmill.sinks.store import Batch


def get_final_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    return plan.treeString(False, False, 1000, False, False)


def count_column_scans(plan: str, column: str) -> int:
    return len(re.findall(rf"FileScan parquet \[[^\]]*\b{column}#", plan))


@contextmanager
def capture_write_plans(monkeypatch) -> Iterator[dict[str, str]]:
    """Capture the final plans of store table writes and materialised pending work within the ``with`` block."""
    plans = {}
    original_write = Batch.write
    original_materialise = incremental.materialise

    def explain_and_materialise(df):
        plans[f"pending {len(plans)}"] = get_final_plan(df)
        return original_materialise(df)

    def explain_and_write(batch, table, df, split_by=()):
        plans[table] = get_final_plan(df)
        return original_write(batch, table, df, split_by)

    with monkeypatch.context() as patch:
        patch.setattr(Batch, "write", explain_and_write)
        patch.setattr(incremental, "materialise", explain_and_materialise)
        yield plans
