"""Run independent Spark writes as concurrent jobs.

Writing several unrelated tables one after another leaves the cluster idle
during each job's tail; submitting them from a few threads lets Spark
schedule their tasks together.  Results come back in submission order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

# At most this many jobs are submitted at once.
MAX_CONCURRENT_JOBS = 6


def run_concurrently(tasks: Sequence[Callable[[], T]], max_jobs: int = MAX_CONCURRENT_JOBS) -> list[T]:
    """Call every task, up to ``max_jobs`` at a time; re-raises the first
    failure (in submission order) after all tasks have finished."""
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=min(max_jobs, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
    return [f.result() for f in futures]
