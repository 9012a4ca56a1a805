"""Aggregates that a user supplies as four functions, spread over tasks for a hot key.

Spark's own aggregates cover sums and the like. Where a result depends on the
order of a key's rows, they would pass through one task. With a function that
merges neighbouring accumulators, each stretch of a key's rows gets a task of its
own, and only one accumulator for each stretch is gathered.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from streamtally.operators.scan import bucket_of, scan_layout

BATCH_ROWS = 10_000


def _batches(rows: Iterator[tuple], types: Sequence[pa.DataType], names: Sequence[str]) -> Iterator[pa.RecordBatch]:
    found: list[tuple] = []
    for row in rows:
        found.append(row)
        if len(found) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=list(names))
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=list(names))


def aggregate_per_key(df: DataFrame, *, keys: Sequence[str], order_by: str, value: str, create: Callable,
                      add: Callable, merge: Callable, result: Callable, out: str, out_type: str,
                      rows_per_bucket: int | None = None) -> DataFrame:
    """One row for each key: ``keys`` and ``out``, from a user's aggregate over ``value``.

    ``create()`` gives an empty accumulator, ``add(accumulator, value)`` takes in the
    next value in the order of the integer column ``order_by``, ``merge(earlier,
    later)`` joins the accumulators of neighbouring stretches, and
    ``result(accumulator)`` gives a value of the SQL type ``out_type``. Accumulators
    must be picklable. Where the rows are cut into stretches must not matter. Null
    values are added like others, and null keys are one key.
    """
    key_fields = [df.schema[k] for k in keys]
    key_types = [to_arrow_type(f.dataType) for f in key_fields]
    width = len(keys)
    cut = scan_layout(df, order_by, rows_per_bucket)
    rows = df.select(*keys, bucket_of(order_by, cut).alias("_stretch"), F.col(order_by).alias("_order"),
                     F.col(value).alias("_value"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*[column.to_pylist() for column in batch.columns])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretches = groupby(read(batches), key=lambda row: row[:width + 1])
        folded = ((*stretch, pickle.dumps(reduce(lambda acc, row: add(acc, row[-1]), group, create())))
                  for stretch, group in stretches)
        yield from _batches(folded, [*key_types, pa.int64(), pa.binary()], [*keys, "_stretch", "_acc"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = ((*key, result(reduce(merge, (pickle.loads(row[-1]) for row in group))))
                 for key, group in groupby(read(batches), key=lambda row: row[:width]))
        yield from _batches(whole, [*key_types, out_arrow], [*keys, out])

    stretch = T.StructType([*key_fields, T.StructField("_stretch", T.LongType()), T.StructField("_acc", T.BinaryType())])
    final = T.StructType([*key_fields, *T.StructType.fromDDL(f"`{out}` {out_type}").fields])
    out_arrow = to_arrow_type(final[out].dataType)
    parts = rows.repartition(*keys, "_stretch").sortWithinPartitions(*keys, "_stretch", "_order").mapInArrow(added, stretch)
    return parts.repartition(*keys).sortWithinPartitions(*keys, "_stretch").mapInArrow(merged, final)
