"""Tests that table update jobs can safely be run incrementally, rerun and interrupted."""

from itertools import count

import pytest

from tests.support import assert_rows_equal, at, frame
from tickloom.jobs.rollup import backfill_rollups, run_hourly_rollup
from tickloom.operators.rollups import hourly_rollup
from tickloom.sources.schemas import ROLLUP_SCHEMA, TRADE_SCHEMA
from tickloom.sources.store import ROLLUP_TABLE, TRADE_LOG, Table

TRADE_ROWS = [
    ("a", "AAA", 1.0, at("2024-01-01 10:00:00")),
    ("b", "AAA", 2.0, at("2024-01-01 10:59:59.999999")),
    ("c", "BBB", 4.0, at("2024-01-02 11:15:00")),
    ("d", "BBB", 8.0, at("2024-01-02 11:30:00")),
    ("e", "AAA", 16.0, at("2024-01-03 00:00:00")),
]
CUTOFF = at("2024-01-02 11:30")
ARCHIVED_ROWS = [("AAA", at("10:00"), 2, 3.0), ("BBB", at("2024-01-02 11:00"), 1, 4.0)]


@pytest.fixture
def log(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "log"), TRADE_LOG).create(
        frame(spark, TRADE_SCHEMA, TRADE_ROWS)
    )


@pytest.fixture
def hours(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "hours"), ROLLUP_TABLE)


def test_hourly_rollup_job_fully_overwrites_only_target_hour(spark, log, hours):
    unaffected_row = ("AAA", at("09:00"), 7, 7.0)
    hours.create(
        frame(
            spark,
            ROLLUP_SCHEMA,
            [
                unaffected_row,
                ("GONE", at("10:00"), 9, 9.0),
                ("GONE", at("11:00"), 9, 9.0),
            ],
        )
    )
    for run_time in ("11:00:00", "11:59:59", "12:30:00"):
        run_hourly_rollup(spark, log.root.path, hours.root.path, at(run_time))
    assert_rows_equal(hours.read(), [unaffected_row, ("AAA", at("10:00"), 2, 3.0)])


def test_overlapping_backfills_do_not_duplicate_rollups(spark, log, hours):
    for first_hour, last_hour in [
        (at("2024-01-02 11:00"), at("2024-01-03 00:00")),
        (None, at("2024-01-02 11:00")),
    ]:
        backfill_rollups(spark, log.root.path, hours.root.path, first_hour, last_hour)
    assert_rows_equal(hours.read(), hourly_rollup(log.read()))
    with pytest.raises(ValueError, match="after the last hour"):
        backfill_rollups(
            spark, log.root.path, hours.root.path, at("11:00"), at("10:00")
        )
