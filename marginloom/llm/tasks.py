"""Running NumPy and Arrow kernels inside Spark tasks."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from marginloom.operators.staging import get_run_folder
from marginloom.storage.files import Files

SLICE_BYTES = 1 << 20

_shipped_app_ids: set[str] = set()
_shipping_lock = threading.Lock()


def make_arrow_udf(
    spark: SparkSession,
    kernel: Callable[..., pa.Array],
    returns: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """A column function from a kernel that maps Arrow arrays to one array of the same length.

    The kernel sees about ``slice_bytes`` of its first argument at a time, and always whole rows. Its working memory
    therefore follows the longest row, not the size of a batch or a partition.
    """
    ship_library(spark)

    def in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for start, end in iter_slice_bounds(arrays[0], slice_bytes):
                yield kernel(*(array[start:end] for array in arrays))

    in_slices.__name__ = getattr(kernel, "__name__", "kernel")
    return arrow_udf(in_slices, returns)


def iter_slice_bounds(
    strings: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """The first and the last-plus-one row of consecutive slices of about ``slice_bytes`` each."""
    sizes = pc.binary_length(strings).fill_null(0).to_numpy()
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // slice_bytes)) + 1
    return pairwise([0, *cuts.tolist(), len(sizes)])


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Arrays of equal length as the fields of one struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application, whether or not it is installed there."""
    context = spark.sparkContext
    with _shipping_lock:
        if context.applicationId in _shipped_app_ids:
            return
        package = Path(__file__).resolve().parents[1]
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = f"{get_run_folder(spark)}/{package.name}-{uuid.uuid4().hex}.zip"
        Files(spark, path).publish(path, content.getvalue())
        context.addPyFile(path)
        _shipped_app_ids.add(context.applicationId)
