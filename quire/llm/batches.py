"""How much text Spark hands to Python at once, and what Python keeps afterwards."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

_MOST_BYTES = 4 << 20
_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_Batch = TypeVar("_Batch")


def bound_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, for the rest of the session.

    Spark's own limit counts rows, and 10,000 long texts, held on both sides and then split into words, can
    outgrow an executor.  A lower limit set by the user stays.
    """
    if int(spark.conf.get(_SETTING).rstrip("b")) > _MOST_BYTES:
        spark.conf.set(_SETTING, str(_MOST_BYTES))


def release_memory() -> None:
    """Return freed memory to the system, which Python's allocators would keep for as long as the process lives.

    Spark reuses its Python processes, so what one stage freed would otherwise count against all later ones.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def releasing(batches: Iterator[_Batch]) -> Iterator[_Batch]:
    """The same batches, with :func:`release_memory` after the last one."""
    yield from batches
    release_memory()
