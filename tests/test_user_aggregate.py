"""A user's own aggregate gives the same result wherever a key's rows are cut."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from streamtally.operators.aggregate import aggregate_per_key
from streamtally.plans import keyed_jobs
from tests.compare import rows_of, spark_rows
from tests.conftest import duck_views


@pytest.mark.parametrize("rows_per_bucket", [None, 37])
@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_longest_rises_equal_sql(spark, test_data_dir, data, rows_per_bucket):
    folder = os.path.join(test_data_dir, data)
    got = keyed_jobs.longest_rises(spark, folder, rows_per_bucket)
    assert spark_rows(got) == rows_of(duck_views(folder).execute(keyed_jobs.LONGEST_RISES_SQL).df())


@pytest.mark.parametrize("rows_per_bucket", [1, 4, None])
def test_values_reach_the_functions_in_order(spark, rows_per_bucket):
    rows = [(i, None if i % 3 == 0 else "ab"[i % 2], f"{i}" if i % 7 else None) for i in range(60)]
    df = spark.createDataFrame(rows, "seq long, k string, v string").repartition(5)
    got = aggregate_per_key(df, keys=["k"], order_by="seq", value="v", create=list, add=lambda acc, v: [*acc, v],
                            merge=lambda a, b: a + b, result=lambda acc: ",".join(map(str, acc)), out="all",
                            out_type="string", rows_per_bucket=rows_per_bucket)
    expected = defaultdict(list)
    for _, k, v in rows:
        expected[k].append(str(v))
    assert {r["k"]: r["all"] for r in got.collect()} == {k: ",".join(v) for k, v in expected.items()}
    assert aggregate_per_key(df.limit(0), keys=["k"], order_by="seq", value="v", create=list, add=max, merge=max,
                             result=str, out="all", out_type="string").count() == 0
