"""Running Python inside tasks, a few megabytes at a time."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from itertools import groupby
from operator import attrgetter
from types import SimpleNamespace as Record

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# The code of this package travels with its tasks, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

_SLICE_BYTES = 2 << 20

RecordMapper = Callable[[Iterator[Record]], Iterable[tuple]]


def slices(batches: Iterable) -> Iterator:
    """Arrow arrays or batches, cut down so that their Python form stays small."""
    for batch in batches:
        rows = max(1, len(batch) * _SLICE_BYTES // max(1, batch.nbytes))
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def map_values(value: str, prepare: Callable[[], Callable], result_type: str) -> Column:
    """Apply to each `value` the function that `prepare` builds once per task."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def each_value(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = prepare()
        for values in slices(batches):
            yield pa.array([function(item) for item in values.to_pylist()], arrow_type)

    return each_value(F.expr(value))


def map_records(rows: DataFrame, work: RecordMapper, schema: str) -> DataFrame:
    """Stream each partition through `work`, which yields tuples in the order of `schema`."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def each_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            Record(**row) for part in slices(batches) for row in part.to_pylist()
        )
        for results in batch_by_weight(
            work(records), _estimate_row_bytes, _SLICE_BYTES
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))
        # Workers are reused, and Arrow would hold on to what it has freed.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(each_partition, schema)


def map_groups(
    dealt: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    work: RecordMapper,
    schema: str,
) -> DataFrame:
    """Stream each group through `work` in `order`, without ever holding the group.

    `dealt` must be partitioned so that the rows of a key lie together.
    """

    def each_group(records: Iterator[Record]) -> Iterator[tuple]:
        for _, group in groupby(records, attrgetter(*key)):
            yield from work(group)

    return map_records(dealt.sortWithinPartitions(*key, *order), each_group, schema)


def batch_by_weight(
    items: Iterable, weigh: Callable[..., int], weight: int
) -> Iterator[list]:
    """Consecutive lists of `items`, each closed as soon as it reaches `weight`."""
    bundle, total = [], 0
    for item in items:
        bundle.append(item)
        total += weigh(item)
        if total >= weight:
            yield bundle
            bundle, total = [], 0
    if bundle:
        yield bundle


def _estimate_row_bytes(result: tuple) -> int:
    return sum(16 + len(value) if isinstance(value, Sized) else 16 for value in result)
