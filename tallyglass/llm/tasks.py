"""Helpers for running vectorized code in Spark tasks on chunks of bounded size."""

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from tallyglass.llm.arrays import run_start_mask, group_indexes_by_key
from tallyglass.operators.placement import coalesce_partitions
from tallyglass.settings import shuffle_partitions

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Approximate text size per chunk. Vectorized code needs tens of bytes of memory per byte of text.
CHUNK_BYTES = 1 << 20

# Small records for the same bucket (`address`) are shuffled as one compressed payload (`parcel`).
PAYLOAD_SCHEMA = "address long, parcel binary"

# Spark's Arrow batches default to up to 64 MiB, and the JVM and Python each keep several copies.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_RESULT_COLUMN = "text__result"
_COUNTER_SLICES = 64


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Return slices of whole texts, each covering about `CHUNK_BYTES` plus its first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    chunk_starts = np.flatnonzero(run_start_mask(end_offsets // CHUNK_BYTES)).tolist()
    return [slice(*pair) for pair in itertools.pairwise([*chunk_starts, len(texts)])]


def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of the `text` column."""
    for batch in batches:
        for chunk_slice in chunk_slices(batch["text"]):
            yield batch[chunk_slice]


def apply_text_udf(func: Callable[[pa.Array], Columns], schema_ddl: str) -> Column:
    """Apply `func` to the `text` column in chunks, returning a struct with schema `schema_ddl`."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk_slice in chunk_slices(texts):
                result = func(texts[chunk_slice])
                arrays = [
                    pa.array(result[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # Marked nondeterministic only so the optimizer won't copy the call into filters on its result.
    return arrow_udf(run, schema).asNondeterministic()("text")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns of the same name."""
    with_struct = _limit_arrow_batch_size(df).withColumn(_RESULT_COLUMN, struct)
    names = with_struct.schema[_RESULT_COLUMN].dataType.names
    return with_struct.withColumns(
        {name: col(_RESULT_COLUMN)[name] for name in names}
    ).drop(_RESULT_COLUMN)


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize flat arrays into one compressed payload."""
    sizes = np.array([array.nbytes for array in arrays], dtype=np.int64)
    return zstandard.compress(
        b"".join(array.tobytes() for array in (sizes, *arrays)), 1
    )


def unpack_arrays(
    payloads: Sequence[bytes], dtypes: Sequence[type]
) -> list[np.ndarray]:
    """Deserialize one or more payloads and concatenate their corresponding arrays."""
    parts = []
    for payload in payloads:
        data = np.frombuffer(zstandard.decompress(payload), np.uint8)
        sizes, body = np.split(data, [8 * len(dtypes)])
        parts.append(np.split(body, np.cumsum(sizes.view(np.int64))[:-1]))
    columns = zip(*parts, strict=True)
    return [
        np.concatenate(column).view(dtype)
        for column, dtype in zip(columns, dtypes, strict=True)
    ]


def build_payload_batch(
    addresses: np.ndarray, get_arrays: Callable[[np.ndarray], Sequence[np.ndarray]]
) -> pa.RecordBatch:
    """Build one `PAYLOAD_SCHEMA` row per bucket from `get_arrays` of its ordered record indexes."""
    index_groups = group_indexes_by_key(addresses)
    payloads = pa.array(
        [pack_arrays(*get_arrays(indexes)) for indexes in index_groups], pa.binary()
    )
    buckets = addresses[[indexes[0] for indexes in index_groups]].astype(np.int64)
    return pa.record_batch({"address": buckets, "parcel": payloads})


def pack_records_by_bucket(
    addresses: np.ndarray, fields: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Call `build_payload_batch` for records that have one value in each of `fields`."""
    return build_payload_batch(
        addresses, lambda indexes: [field[indexes] for field in fields]
    )


def compute_bucket_count(df: DataFrame, total: int, per_bucket: int) -> int:
    """Return enough buckets to hold `total` items at `per_bucket` each and to balance the tasks."""
    return max(total // per_bucket + 1, 2 * shuffle_partitions(df.sparkSession))


def count_by_index(
    df: DataFrame, get_indexes: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Count how often `get_indexes` returns each index below `size`, over all chunks of `df`.

    `df` must have a `text` column. Tasks compute partial counts, which are summed slice by slice.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, dtype=np.int64)
        for chunk in iter_chunks(batches):
            np.add.at(counts, get_indexes(chunk), 1)
        for slice_id, slice_counts in enumerate(
            np.array_split(counts, _COUNTER_SLICES)
        ):
            if slice_counts.any():
                yield pa.record_batch(
                    {"address": [slice_id], "parcel": [pack_arrays(slice_counts)]}
                )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            sums[row["address"]] = sums.get(row["address"], 0) + _unpack_counts(
                row["parcel"]
            )
        for slice_id, slice_counts in sums.items():
            yield pa.record_batch(
                {"address": [slice_id], "parcel": [pack_arrays(slice_counts)]}
            )

    partial_counts = coalesce_partitions(_limit_arrow_batch_size(df)).mapInArrow(
        count_partition, PAYLOAD_SCHEMA
    )
    totals = np.zeros(size, dtype=np.int64)
    slices = np.array_split(totals, _COUNTER_SLICES)
    for slice_id, payload in (
        partial_counts.repartition("address")
        .mapInArrow(merge_counts, PAYLOAD_SCHEMA)
        .collect()
    ):
        slices[slice_id] += _unpack_counts(payload)
    return totals


def _limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batch size to a few chunks, unless it is already configured."""
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, 4 * CHUNK_BYTES)
    return df


def _unpack_counts(payload: bytes) -> np.ndarray:
    return unpack_arrays([payload], [np.int64])[0]
