"""The late-data stream equals its reference SQL, also when stopped and resumed."""

from __future__ import annotations

import os

import duckdb
import pyarrow.parquet as pq
import pytest

from streamtally.plans.late_data_jobs import LATE_DATA_SQL, late_data


def as_rows(frame):
    frame = frame[["output", "line_id", "word", "lines", "text"]]
    return sorted(map(repr, frame.astype(object).where(frame.notna(), None).values.tolist()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_data_resumes_without_loss_or_repeats(spark, scratch, test_data_dir, folder):
    lines = pq.read_table(os.path.join(test_data_dir, folder, "timed_lines.parquet")).sort_by("line_id")
    inbox, half = f"{scratch}/timed_lines.parquet", len(lines) // 2
    os.makedirs(inbox)
    for name, part in ("a", lines[:half]), ("b", lines[half:]):
        pq.write_table(part, f"{inbox}/{name}.parquet")
        got = late_data(spark, scratch, path=f"{scratch}/out", checkpoint=f"{scratch}/ckpt").toPandas()
    assert got["lines"].sum() == len(lines)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("timed_lines", lines)
    assert as_rows(got) == as_rows(con.execute(LATE_DATA_SQL).df())
