"""Memory of Python workers, which Spark keeps for the tasks of later stages."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def returns_memory(work: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """Give what Arrow holds but no longer uses back to the system, before a task's work and after it.

    Arrow's pool otherwise keeps the most that any task of the worker has needed.
    """

    @wraps(work)
    def run(batches: Batches) -> Batches:
        pool = pa.default_memory_pool()
        pool.release_unused()
        yield from work(batches)
        pool.release_unused()

    return run
