"""Memory of Python workers, which Spark keeps alive for later tasks of other kinds.

What a task loads for the next one, such as a word cache, and what the C library keeps after large
arrays are freed would otherwise add up over the stages of a job.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import pyarrow as pa

_caches: list[dict] = []
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # part of glibc only


def worker_cache() -> dict:
    """A dictionary that lives as long as the worker, or until a lean task needs its memory."""
    _caches.append({})
    return _caches[-1]


def give_back() -> None:
    """Return freed memory to the system."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


Batches = Iterator[pa.RecordBatch]


def lean(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """Makes a task start without the caches of other tasks and leave no freed memory behind."""
    @functools.wraps(run)
    def lean_run(batches: Batches) -> Batches:
        for cache in _caches:
            cache.clear()
        give_back()
        try:
            yield from run(batches)
        finally:
            give_back()
    return lean_run
