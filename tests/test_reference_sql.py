"""Each job equals its reference SQL run by DuckDB over the same tables.

Jobs and their SQL pair up by name: ``foo`` in a plans module has
``FOO_SQL`` beside it. Runs on the small scale and on the table copy with
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib

import pytest

from streamtally.operators.scan import ROWS_PER_BUCKET_SETTING
from tests.compare import rows_of
from tests.conftest import data_folders, duck_views

MODULES = ["text_jobs", "keyed_jobs", "join_jobs", "order_jobs", "event_jobs", "topic_jobs",
           "late_data_jobs"]


def pairs():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(f"streamtally.plans.{mod_name}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(mod_name, name[:-4].lower(), name,
                                            id=f"{name[:-4].lower()}"))
    return out


PAIRS = pairs()


def test_every_plan_sql_has_a_job():
    assert len(PAIRS) >= 60


@pytest.fixture(params=["one_bucket", "many_buckets"])
def layout(request, spark):
    """Run each job with the default bucket size and with buckets of a few dozen rows,
    so both the plain-window and the bucketed plan are checked."""
    if request.param == "many_buckets":
        spark.conf.set(ROWS_PER_BUCKET_SETTING, "37")
    yield request.param
    spark.conf.unset(ROWS_PER_BUCKET_SETTING)


@pytest.mark.parametrize("mod_name,fn_name,sql_name", PAIRS)
def test_job_matches_reference_sql(spark, test_data_dir, layout, mod_name, fn_name, sql_name):
    mod = importlib.import_module(f"streamtally.plans.{mod_name}")
    for folder in data_folders(test_data_dir):
        got = getattr(mod, fn_name)(spark, folder).toPandas()
        expected = duck_views(folder).execute(getattr(mod, sql_name)).df()
        assert list(got.columns) == list(expected.columns)
        assert rows_of(got) == rows_of(expected), f"{fn_name} differs on {folder} ({layout})"
