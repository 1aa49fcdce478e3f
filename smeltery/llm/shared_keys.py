"""Find the few keys shared by multiple owners when most keys occur only once.

Near-duplicate searches generate far more hash keys than input rows. As a Spark row, each key would cost several times
its eight bytes, so tasks shuffle their records as one packed array per key bucket, and only shared keys become rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from smeltery.llm.ragged import find_runs
from smeltery.llm.tasks import iter_chunks
from smeltery.llm.words import binary_slices, mix64
from smeltery.operators.sizing import get_shuffle_partitions

RECORDS_PER_BUCKET = 500_000
HOT_KEY_THRESHOLD = 16


def find_shared_keys(
    df: DataFrame,
    extract_records: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    columns: Sequence[str],
    n_records: int,
) -> DataFrame:
    """Return the records whose key has at least two distinct owners. The result may contain duplicates.

    `extract_records` maps a chunk of rows with a `text` column to integer arrays: `key`, followed by `columns`, the
    first of which identifies the owner. `n_records` is the estimated total record count. Each column gets a `first_`
    counterpart from a record with the same key and the smallest owner id.

    To avoid skew, a key that a task sees more than `HOT_KEY_THRESHOLD` times is reduced in a task-specific group, and
    only its first and last owners are sent to the key's bucket. A hot key is thus never collected in one place.
    """
    n_buckets = max(get_shuffle_partitions(df), n_records // RECORDS_PER_BUCKET + 1)
    output_columns = ["key", *columns, *(f"first_{name}" for name in columns)]

    def map_to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_arrays = _coalesce_arrays(
            np.column_stack(extract_records(chunk))
            for chunk in iter_chunks(batches, "text")
        )
        for batch_id, records in enumerate(
            record_arrays, start=TaskContext.get().partitionId() << 32
        ):
            bucket_records, hot_records = _split_hot_key_records(records)
            yield _pack_buckets(
                bucket_records,
                (mix64(bucket_records[:, 0].view(np.uint64)) % n_buckets).astype(
                    np.int64
                ),
            )
            yield _pack_buckets(hot_records, np.full(len(hot_records), -1 - batch_id))

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        records = np.frombuffer(
            b"".join(bucket["records"].to_pylist()), np.int64
        ).reshape(-1, 1 + len(columns))
        _, repeated = _split_by_count(records, 1)
        starts, counts = find_runs(repeated[:, 0])
        is_shared = np.repeat(
            repeated[starts, 1] != repeated[starts + counts - 1, 1], counts
        )
        first_values = repeated[np.repeat(starts, counts)[is_shared], 1:]
        return pa.table([*repeated[is_shared].T, *first_values.T], names=output_columns)

    # Sort deterministically so that a retried task sends every record to the same bucket as its first attempt.
    packed = df.sortWithinPartitions(xxhash64(*df.columns)).mapInArrow(
        map_to_buckets, "bucket long, records binary"
    )
    return packed.groupBy("bucket").applyInArrow(
        reduce_bucket, ", ".join(f"{name} long" for name in output_columns)
    )


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays into batches of at least `RECORDS_PER_BUCKET` records. The last batch may be smaller."""
    buffer = []
    for array in arrays:
        buffer.append(array)
        if sum(map(len, buffer)) >= RECORDS_PER_BUCKET:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _split_by_count(records: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the records whose key occurs at most `limit` times, and the rest sorted and deduplicated."""
    records = records.take(np.argsort(records[:, 0]), axis=0)
    _, counts = find_runs(records[:, 0])
    is_frequent = np.repeat(counts > limit, counts)
    frequent_records = records.compress(is_frequent, axis=0)
    frequent_records = frequent_records[np.lexsort(frequent_records.T[::-1])]
    return (
        records.compress(~is_frequent, axis=0),
        frequent_records[find_runs(*frequent_records.T)[0]],
    )


def _split_hot_key_records(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the records to send to their key's bucket, and all hot-key records."""
    cold_records, hot_records = _split_by_count(records, HOT_KEY_THRESHOLD)
    starts, counts = find_runs(hot_records[:, 0])
    is_first_or_last = hot_records[:, 1] == np.repeat(hot_records[starts, 1], counts)
    is_first_or_last[starts + counts - 1] = True
    return np.concatenate([cold_records, hot_records[is_first_or_last]]), hot_records


def _pack_buckets(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize the records into one binary row per bucket."""
    order = np.argsort(buckets)
    starts, _ = find_runs(buckets[order])
    byte_offsets = np.append(starts, len(records)) * records.shape[1] * records.itemsize
    packed = binary_slices(records.take(order, axis=0).tobytes(), byte_offsets).cast(
        pa.binary()
    )
    return pa.record_batch(
        [buckets[order[starts]], packed], names=["bucket", "records"]
    )
