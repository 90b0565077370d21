"""Sort rows by time when partitions are too large to sort in memory."""

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.schemas import quoted

_ROWS_PER_PACK = 250_000
_ROWS_PER_BATCH = 10_000
_NULL_TIME_SENTINEL = -(2**63)


def range_partition_by_time(
    df: DataFrame, time_col: str, salt_col: str, partitions: int, slices_each: int
) -> DataFrame:
    """Range-partition ``df`` by the TIMESTAMP_NTZ ``time_col`` and sort each partition ascending, nulls first.

    Spark rows are about fifteen times their Parquet size, so sorting a file's worth spills to disk.
    Instead, each partition is split into ``slices_each`` slices of roughly equal size. Spark shuffles and
    sorts compressed Arrow payloads of each slice's rows, and a task decompresses one slice at a time.
    Equal timestamps spanning several slices are distributed across them by the integer ``salt_col``.
    """
    bounds = _estimate_slice_bounds(df, time_col, partitions * slices_each)

    def to_epoch_micros(table: pa.Table) -> np.ndarray:
        return (
            table[time_col].cast(pa.int64()).fill_null(_NULL_TIME_SENTINEL).to_numpy()
        )

    def serialize_slices(table: pa.Table) -> Iterator[pa.RecordBatch]:
        first_slice, last_slice = (
            np.searchsorted(bounds, to_epoch_micros(table), side)
            for side in ("left", "right")
        )
        slice_ids = first_slice + table[salt_col].fill_null(0).to_numpy() % (
            last_slice - first_slice + 1
        )
        sort_indices = np.argsort(slice_ids, kind="stable")
        unique_ids, offsets = np.unique(slice_ids[sort_indices], return_index=True)
        table, options = table.combine_chunks(), pa.ipc.IpcWriteOptions(
            compression="zstd", use_threads=False
        )
        for slice_id, row_indices in zip(
            unique_ids.tolist(), np.split(sort_indices, offsets[1:])
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
                writer.write_table(table.take(row_indices))
            yield pa.RecordBatch.from_pydict(
                {"slice": [slice_id], "pack": [sink.getvalue().to_pybytes()]}
            )

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _ROWS_PER_PACK:
                yield from serialize_slices(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield from serialize_slices(pa.Table.from_batches(buffer))

    def deserialize_and_sort(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        payloads = (
            pair
            for batch in batches
            for pair in zip(batch["slice"].to_pylist(), batch["pack"])
        )
        for _, slice_payloads in groupby(payloads, key=lambda pair: pair[0]):
            table = pa.concat_tables(
                pa.ipc.open_stream(payload.as_py()).read_all()
                for _, payload in slice_payloads
            )
            yield from table.take(
                np.argsort(to_epoch_micros(table), kind="stable")
            ).to_batches(_ROWS_PER_BATCH)

    return (
        df.mapInArrow(serialize_partition, "slice bigint, pack binary")
        .repartitionById(partitions, expr(f"int(slice DIV {slices_each})"))
        .sortWithinPartitions("slice")
        .mapInArrow(deserialize_and_sort, df.schema)
    )


def _estimate_slice_bounds(df: DataFrame, time_col: str, num_slices: int) -> np.ndarray:
    """Estimate slice boundaries in epoch microseconds. Errors affect slice sizes, never the sort order."""
    if num_slices == 1:
        return np.array([], np.int64)
    micros_expr = f"nvl(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {quoted(time_col)}), {_NULL_TIME_SENTINEL}L)"
    quantiles = ", ".join(f"{index / num_slices}D" for index in range(1, num_slices))
    bounds = df.selectExpr(
        f"percentile_approx({micros_expr}, array({quantiles}), {max(1000, 10 * num_slices)})"
    ).first()[0]
    return np.sort(np.array(bounds or [], np.int64))
