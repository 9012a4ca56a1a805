"""Streaming jobs over the real tables equal their batch jobs."""

from __future__ import annotations

import os

import pytest

from streamtally.plans import event_jobs, keyed_jobs, stream_jobs, text_jobs
from tests.compare import rows_of

CASES = [
    (stream_jobs.socket_word_running_totals_stream, {}, text_jobs.socket_word_running_totals,
     ["line_id", "pos", "word", "total"]),
    (stream_jobs.rolling_sum_per_key_stream, {}, keyed_jobs.rolling_sum_per_key,
     ["reading_seq", "key_id", "total"]),
    (stream_jobs.count_window_average_stream, {}, keyed_jobs.count_window_average,
     ["key_id", "block_no", "last_seq", "avg"]),
    (stream_jobs.buffered_sink_groups_stream, {"threshold": 3},
     lambda s, d: keyed_jobs.buffered_sink_groups(s, d, threshold=3),
     ["key_id", "group_no", "first_seq", "last_seq", "records"]),
    (stream_jobs.hot_word_rolling_sum_stream, {}, event_jobs.hot_word_rolling_sum,
     ["event_seq", "word", "total"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("stream_job,kwargs,batch_job,cols", CASES,
                         ids=[c[0].__name__ for c in CASES])
def test_stream_job_equals_batch(spark, scratch, test_data_dir, folder, stream_job, kwargs,
                                 batch_job, cols):
    data = os.path.join(test_data_dir, folder)
    stream_job(spark, data, path=f"{scratch}/out", checkpoint=f"{scratch}/ckpt",
               **kwargs).awaitTermination()
    got = spark.read.parquet(f"{scratch}/out").select(*cols).toPandas()
    expected = batch_job(spark, data).select(*cols).toPandas()
    assert rows_of(got) == rows_of(expected)


@pytest.mark.parametrize("stream_job,batch_job", [
    (stream_jobs.comma_sliding_word_count_stream, text_jobs.comma_sliding_word_count),
    (stream_jobs.tab_sliding_word_count_stream, text_jobs.tab_sliding_word_count),
], ids=["comma", "tab"])
def test_sliding_count_streams_equal_batch(spark, scratch, test_data_dir, stream_job, batch_job):
    data = os.path.join(test_data_dir, "sf0.001")
    got = stream_job(spark, data, table_path=f"{scratch}/table", checkpoint=f"{scratch}/ckpt")
    cols = ["window_start", "window_end", "word", "count"]
    assert rows_of(got.select(*cols).toPandas()) == rows_of(
        batch_job(spark, data).select(*cols).toPandas())
