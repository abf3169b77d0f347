"""Tests for job outputs: JSON responses, CSV reports and time-ordered tables."""

import csv
import json
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows_equal, at, frame, settings
from tickloom.jobs import reports
from tickloom.jobs.csv_load import load_csv_folder
from tickloom.jobs.exploration import (
    GAP_ANALYSES,
    TRADE_ANALYSES,
    explore_csv_folder,
    explore_csv_lines,
)
from tickloom.jobs.sql import run_sql
from tickloom.sources.csv_trades import HEADER, parse_csv_lines
from tickloom.sources.schemas import (
    PRICE_SCHEMA,
    ROLLUP_SCHEMA,
    TRADE_SCHEMA,
    read_table,
)

CLOCK = at("12:30:45")
SPECIAL_CHARS = ' 霧,"x"\\ '
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def rollups(spark):
    rows = [
        ("BBB", at("11:00"), 2, 1234.5),
        ("BBB", at("06:00"), 1, 0.25),
        (SPECIAL_CHARS, at("11:00"), 5, 2.0),
    ]
    return frame(spark, ROLLUP_SCHEMA, [*rows, ("OPEN", at("12:00"), 9, 9.0)])


@pytest.fixture(scope="module")
def trades(spark):
    return frame(
        spark,
        TRADE_SCHEMA,
        [("a", "AAA", 1.5, at("12:29")), ("b", SPECIAL_CHARS, 7.0, at("12:00"))],
    )


@pytest.fixture(scope="module")
def prices(spark):
    return frame(
        spark, PRICE_SCHEMA, [("AAA", 2.0, None, CLOCK), ("BBB", 4.0, 3.0, CLOCK)]
    )


def read_json_records(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in directory.glob("*.json")
        for line in file.read_text("utf-8").splitlines()
    ]


def read_csv_rows(file: Path) -> list[list[str]]:
    return list(csv.reader(file.read_text("utf-8").splitlines()))


def read_rows_in_file_order(directory: Path) -> list[dict]:
    return [
        row
        for file in sorted(directory.glob("*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]


def test_reports_are_single_csv_files_with_unformatted_numbers_in_rank_order(
    spark, rollups, tmp_path
):
    with settings(spark, NO_COALESCE_CONF):
        reports.export_activity_reports(rollups, str(tmp_path), CLOCK)
        headers = reports.HEADERS | {"symbol": "Paire, cotée"}
        reports.export_hourly_report(rollups, str(tmp_path), CLOCK, headers=headers)
    assert {file.name: read_csv_rows(file) for file in tmp_path.glob("[!.]*")} == {
        "transactions_6h_20240101_123045.csv": [
            ["Symbol", "Transactions"],
            [SPECIAL_CHARS, "5"],
            ["BBB", "3"],
        ],
        "volume_6h_20240101_123045.csv": [
            ["Symbol", "Volume"],
            ["BBB", "1234.75"],
            [SPECIAL_CHARS, "2.0"],
        ],
        "stats_12h_20240101_123045.csv": [
            ["Paire, cotée", "Hour", "Transactions", "Volume"],
            [SPECIAL_CHARS, "2024-01-01 11:00", "5", "2.0"],
            ["BBB", "2024-01-01 11:00", "2", "1234.5"],
            ["BBB", "2024-01-01 06:00", "1", "0.25"],
        ],
    }


@pytest.fixture
def csv_folder(tmp_path) -> Path:
    # The malformed lines are synthetic test data.
    files = {
        "first.csv": [
            "c,AAA ,1.5E+01,01/02/2024 10:00:00",
            "",
            "x,AAA,#VALUE!,2024-01-01 10:00:00",
            " ",
            ",,,",
        ],
        "second.csv": [
            '"a","B,""B","5","2024-01-01T10:00:00.25"',
            "b,AAA ,80,2024-01-01 10:00:01",
            "x,AAA,1,2024-02-30 10:00:00",
        ],
    }
    (tmp_path / "csv").mkdir()
    for name, lines in files.items():
        (tmp_path / "csv" / name).write_text("\r\n".join([HEADER, *lines]), "utf-8-sig")
    return tmp_path / "csv"


def test_every_csv_line_is_loaded_quarantined_or_skipped(spark, csv_folder, tmp_path):
    with settings(spark, NO_COALESCE_CONF):
        result = load_csv_folder(spark, str(csv_folder), str(tmp_path / "out"))
    assert [
        tuple(row.values())
        for row in read_rows_in_file_order(tmp_path / "out" / "trades")
    ] == [
        (None, None, None, None),
        ("a", 'B,"B', 5.0, at("10:00:00.25")),
        ("b", "AAA ", 80.0, at("10:00:01")),
        ("c", "AAA ", 15.0, at("2024-01-02 10:00")),
    ]
    assert_rows_equal(
        result.rejects,
        [
            ("first.csv", " ", "field_count"),
            ("first.csv", "x,AAA,#VALUE!,2024-01-01 10:00:00", "trade_volume"),
            ("second.csv", "x,AAA,1,2024-02-30 10:00:00", "currenttimestamp"),
        ],
    )
    assert result.lines == {
        "accepted": 4,
        "skipped": 3,
        "field_count": 1,
        "trade_volume": 1,
        "currenttimestamp": 1,
    }


def test_csv_parser_handles_malformed_lines_without_raising(spark):
    lines = [
        ("," * 30000,),
        (f'a,"{"," * 30000}",1,',),
        ('a,"b,1,',),
        ("a,b,1e999,",),
        ("a,b,1,0000-01-01 00:00:00",),
    ]
    outcomes = [
        row.outcome
        for row in parse_csv_lines(frame(spark, "csv_line string", lines)).collect()
    ]
    assert outcomes == [
        "field_count",
        "accepted",
        "field_count",
        "trade_volume",
        "currenttimestamp",
    ]


def test_csv_parser_rejects_very_long_invalid_number_quickly(spark):
    lines = frame(spark, "csv_line string", [(f"a,b,{'1' * 1_000_000}x,",)])
    start_time = time.monotonic()
    assert parse_csv_lines(lines).first().outcome == "trade_volume"
    assert time.monotonic() - start_time < 20


def test_exploration_accepts_nanosecond_timestamp_rejected_by_loader(spark, tmp_path):
    lines = frame(
        spark, "csv_line string", [("a,AAA,1,2024-01-01 09:58:36.123456789",)]
    )
    assert parse_csv_lines(lines).first().outcome == "currenttimestamp"
    assert_rows_equal(
        explore_csv_lines(lines, str(tmp_path)).select("trades", "peak_minute"),
        [(1, at("09:58"))],
    )


def test_exploration_writes_all_tables_consistent_with_summary(
    spark, csv_folder, tmp_path
):
    summary = explore_csv_folder(spark, str(csv_folder), str(tmp_path / "out"))
    assert_rows_equal(
        summary, [(3, 2, 100.0, 15.0, 80.0, "AAA ", at("10:00"), 43199.875, 100 / 3)]
    )
    tables = {
        name: read_rows_in_file_order(tmp_path / "out" / name)
        for name in [*TRADE_ANALYSES, *GAP_ANALYSES, "summary"]
    }
    assert all(tables.values())
    assert {
        len(tables[name])
        for name in ("rolling_mean", "lorenz_curves", "pareto_curve", "largest_trades")
    } == {3}
    assert sum(row["trade_count"] for row in tables["volume_histogram"]) == 3
    assert sum(row["gap_count"] for row in tables["gap_histogram"]) == 2
    assert sum(row["volume"] for row in tables["volume_per_minute"]) == 100
    assert ",".join(row["column_name"] for row in tables["column_profile"]) == HEADER


def test_sql_parameter_binding_prevents_injection(trades, rollups, prices):
    base_query = "SELECT trade_id, transaction_count FROM historical_trades JOIN symbol_stats_last_hour USING (symbol)"
    query = f"{base_query} WHERE symbol = :symbol"
    assert_rows_equal(
        run_sql(query, trades, rollups, prices, {"symbol": SPECIAL_CHARS}), [("b", 5)]
    )
    assert_rows_equal(
        run_sql(query, trades, rollups, prices, {"symbol": "x' OR '1' = '1"}), []
    )
