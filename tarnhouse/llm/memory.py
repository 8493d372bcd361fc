"""Helpers for reducing the memory footprint of long-lived Python processes."""

import ctypes
import sys

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame


def broadcast_model(df: DataFrame, model: object) -> Broadcast:
    """Broadcast a model using `df`'s SparkContext and release memory left over from building it."""
    model_bc = df.sparkSession.sparkContext.broadcast(model)
    release_memory()
    return model_bc


def release_memory() -> None:
    """Return freed memory to the operating system.

    The Arrow and libc allocators retain freed memory. On an idle worker, or on the driver after
    fitting a model, it would otherwise keep counting against the memory limit shared with the JVM.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
