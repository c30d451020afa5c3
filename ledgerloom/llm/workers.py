"""Python workers that keep no memory which they don't use.

Spark uses a worker for many tasks in turn. The memory that a task frees stays with the worker's
allocators, and each kind of task leaves other gaps there, so idle workers grow from job to job.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa


def give_back_memory() -> None:
    """Return what this process has freed to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def tidy(function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]) -> Callable:
    """`function`, for mapInPandas, giving back its memory at the end of each task."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from function(batches)
        give_back_memory()

    return run


def tidy_group(function: Callable[[pd.DataFrame], pd.DataFrame]) -> Callable:
    """`function`, for applyInPandas, giving back its memory after each group."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        result = function(rows)
        give_back_memory()
        return result

    return run
