"""Helpers for running NumPy code over Arrow batches on executors with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import from_arrow_schema

import haulcast
from haulcast.sources.scratch import Scratch

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, np.ndarray | pa.Array | list]

# Working arrays use tens of bytes per byte of text and are fastest when they fit in CPU cache.
SLICE_BYTES = 2**20
# Each task holds several off-heap copies of a batch, so Spark's 64 MiB default is too large.
ARROW_BATCH_CONFIG = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")

_VECTOR_ENTRY_SCHEMA = pa.schema({"index": pa.int64(), "value": pa.float64()})


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: pa.Schema
) -> DataFrame:
    """Apply `func` to each partition's batches; it must yield column dicts matching `schema`."""
    prepare_workers(df.sparkSession)

    def map_partition(batches: Batches) -> Batches:
        with _shared_allocator():
            for columns in func(batches):
                yield pa.RecordBatch.from_pydict(columns, schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))


def apply_text_udf(
    func: Callable[[pa.Array], Columns],
    schema: pa.Schema,
    text: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Build a struct column by applying `func` to batches of whole texts; nulls count as empty."""
    prepare_workers(SparkSession.active())

    def map_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = (
            texts[rows] for texts in batches for rows in text_slices(texts, slice_bytes)
        )
        with _shared_allocator():
            for texts in slices:
                yield pa.RecordBatch.from_pydict(func(texts), schema).to_struct_array()

    return arrow_udf(map_texts, from_arrow_schema(schema))(text_or_empty(text))


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(text, lit(""))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices, each ending with the row where its total size reaches `limit`."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = (
            int(np.searchsorted(end_offsets, end_offsets[start] - sizes[start] + limit))
            + 1
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about `target_bytes` each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), target_bytes)


def sliced(
    batches: Batches, target_bytes: int = SLICE_BYTES, by: str = "text"
) -> Batches:
    """Split batches so that column `by` holds about `target_bytes` per batch."""
    for batch in batches:
        for rows in text_slices(batch[by], target_bytes):
            yield batch[rows]


def sum_over_tasks(
    df: DataFrame, func: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length `size` that `func` computes from each partition's batches.

    The element-wise sum runs on the cluster, so the driver collects a single result regardless
    of the number of tasks.
    """

    def emit_nonzero(batches: Batches) -> Iterator[Columns]:
        vector = func(batches).ravel()
        for start in range(0, size, 2**18):
            indices = start + np.flatnonzero(vector[start : start + 2**18])
            yield {"index": indices, "value": vector[indices].astype(np.float64)}

    sums = (
        map_batches(df, emit_nonzero, _VECTOR_ENTRY_SCHEMA)
        .groupBy("index")
        .agg(F.sum("value"))
        .toArrow()
    )
    total = np.zeros(size)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and ship the package to executors."""
    if spark.conf.get(ARROW_BATCH_CONFIG[0], None) is None:
        spark.conf.set(*ARROW_BATCH_CONFIG)
    _ship_library(spark.sparkContext)


@contextmanager
def _shared_allocator() -> Iterator[None]:
    """Let Arrow and NumPy reuse each other's freed memory, and release it when the task ends."""
    previous_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        previous_pool.release_unused()
        system_pool.release_unused()


@cache
def _ship_library(context: SparkContext) -> None:
    """Ship the package to the executors, unless it was loaded from a `--py-files` archive."""
    package_dir = Path(haulcast.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = Scratch(SparkSession.active()).folder / f"haulcast-{uuid4().hex}.zip"
    file_system, path = target.hadoop_handle()
    stream = file_system.create(path)
    stream.write(buffer.getvalue())
    stream.close()
    context.addPyFile(file_system.makeQualified(path).toString())
