"""Run independent Spark actions concurrently, so that the cluster does not idle between them."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_CONCURRENT_ACTIONS = 8


@contextmanager
def concurrent_actions(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit(func, *args)`` callable. On exit, wait for all actions and raise the first error."""
    futures: list[Future] = []
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:

        def submit(func: Callable, *args) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(func), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame shared by several actions for the duration of a ``with`` block."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
