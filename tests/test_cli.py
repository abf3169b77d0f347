"""End-to-end tests for the command-line interface."""

import json
import shlex

import pytest

from tests.support import sample_data_dir
from tickloom.cli import COMMANDS, main
from tickloom.sources.schemas import table_path

CLOCK_ARG = "--clock 2024-10-28T14:30:45"


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"usage: tickloom {name}" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        "transaction-counts --rollups {rollups} --output {out} {clock} --hours 2",
        "hourly-series --rollups {rollups} --output {out} {clock}",
        "activity-reports --rollups {rollups} --output {out} {clock}",
        "hourly-report --rollups {rollups} --output {out} {clock}",
        "top-volumes --log {log} --output {out} {clock} --top-n 1",
        "local-activity --log {log} --output {out} --as-of 2024-10-27T04:30 --zone Asia/Kolkata",
        "trade-counts --log {log} --output {out} --symbols XBTUSDT ETHUSDT",
        "current-prices --prices {prices} --output {out} --symbols XBTUSDT",
        "import-trades --source {log} --log {out}",
        "import-prices --source {prices} --prices {out}",
        "import-rollups --history {rollups} --rollups {out}",
        "clear-buffer --target {out} --symbol XBTUSDT --as-of 2024-10-28T12:00",
        "query --name whale_trades --data-dir {data} --output {out}",
    ],
    ids=lambda line: line.split()[0],
)
def test_commands_accept_plain_parquet_and_write_output(spark, tmp_path, line):
    data_dir = sample_data_dir("sf0.001")
    output_path = tmp_path / "out"
    tables = {
        "log": "historical_trades",
        "rollups": "symbol_stats_last_hour",
        "prices": "current_price",
    }
    paths = {option: table_path(data_dir, name) for option, name in tables.items()}
    main(
        line.format(data=data_dir, out=output_path, clock=CLOCK_ARG, **paths).split(),
        spark,
    )
    assert output_path.exists()
