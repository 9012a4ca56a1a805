"""Hourly delay percentiles keep their stated error."""

from __future__ import annotations

import os

import pytest

from streamtally.plans.event_jobs import PERCENTILES, hourly_delay_percentiles, word_events


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_ranks_are_close(spark, test_data_dir, data):
    folder = os.path.join(test_data_dir, data)
    delays = {}
    for row in word_events(spark, folder).where("event_ms is not null").selectExpr(
            "date_trunc('hour', received_at) hour", "unix_millis(received_at) - event_ms delay").collect():
        delays.setdefault(row["hour"], []).append(row["delay"])
    got = hourly_delay_percentiles(spark, folder).collect()
    assert len(got) == len(PERCENTILES) * len(delays)
    for row in got:
        hour, share = delays[row["hour_start"]], row["percentile"] / 100
        assert row["events"] == len(hour) and row["delay_ms"] in hour
        assert sum(d < row["delay_ms"] for d in hour) <= (share + 0.005) * len(hour)
        assert sum(d <= row["delay_ms"] for d in hour) >= (share - 0.005) * len(hour)
