"""Run vectorized code inside Spark tasks on size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from giftledger.sources import files
from giftledger.sources.scratch import new_scratch_path

BATCH_BYTES = 4 * 2**20

ColumnBatch = Mapping[str, object]


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, unless it was loaded from an archive."""
    package_root = Path(__file__).resolve().parents[1]
    if not package_root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_root.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_root.parent).as_posix(), source.read_bytes()
            )
    fs, zip_path = files.resolve(spark, f"{new_scratch_path(spark, 'library')}.zip")
    stream = fs.create(zip_path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(zip_path.toString())


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` each. An oversized row becomes its own batch."""
    for batch in batches:
        if batch.nbytes > max_bytes and batch.num_rows > 1:
            mid = batch.num_rows // 2
            yield from split_batches([batch.slice(0, mid), batch.slice(mid)], max_bytes)
        elif batch.num_rows:
            yield batch


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Stream each partition's batches through ``func``, which yields name-to-column mappings."""
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_pydict(out, output_schema) for out in func(batches)
        ),
        schema,
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to ``df`` in non-empty batches of at most ``batch_bytes``."""
    return map_partitions(
        df, lambda batches: map(func, split_batches(batches, batch_bytes)), schema
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and byte ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
