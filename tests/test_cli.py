"""The command line: the hourly load takes date and hour, validates them, and reruns safely."""

import json

import pytest

from churnlens.cli import main, parser


def test_hour_and_date_are_validated():
    with pytest.raises(SystemExit):
        parser().parse_args(["load-checkout-fact-hour", "--data-dir", "d", "--fact-path", "p", "--date", "2026-03-02", "--hour", "24"])
    with pytest.raises(SystemExit):
        parser().parse_args(["load-checkout-fact-hour", "--data-dir", "d", "--fact-path", "p", "--date", "3/2/2026", "--hour", "00"])


def test_hourly_load_from_the_command_line(spark, sf001, scratch, capsys):
    argv = ["load-checkout-fact-hour", "--data-dir", sf001, "--fact-path", scratch, "--date", "2026-03-02", "--hour", "05"]
    assert main(argv) == 0
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert main(argv) == 0
    second = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    expected = spark.read.parquet(f"{sf001}/checkout_events.parquet").where("event_date = '2026-03-02' AND event_hour = '05'").count()
    assert first["rows"] == second["rows"] == expected


def test_other_commands(spark, sf0001, scratch, capsys):
    assert main(["backfill-checkout-fact-day", "--data-dir", sf0001, "--fact-path", f"{scratch}/fact", "--date", "2026-03-03"]) == 0
    day = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    expected = spark.read.parquet(f"{sf0001}/checkout_events.parquet").where("event_date = '2026-03-03'").count()
    assert day["rows"] == expected
    assert main(["ingest-usage-csv", "--data-dir", sf0001, "--out-path", f"{scratch}/usage"]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["rows"] > 0
    assert main(["churn-report", "--data-dir", sf0001, "--version", "1"]) == 0
    assert "$ Spend Amount" in capsys.readouterr().out
    assert main(["train-churn-model", "--data-dir", sf0001, "--keyed-split", "--out-dir", f"{scratch}/train"]) == 0
    record = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert record["num_trees"] == 10 and record["runs_path"].endswith("/runs")


def test_one_usage_table_is_changed_from_the_command_line(spark, sf0001, scratch, capsys):
    table = ["--data-dir", sf0001, "--table-path", scratch]
    rows = spark.read.parquet(f"{sf0001}/phone_usage.parquet").count()
    printed = []
    for command in (["merge-usage-updates"], ["delete-usage-rows", "--all"], ["restore-usage-version", "--version", "0", "--request", "undo"]):
        assert main([*command, *table]) == 0
        printed.append(json.loads(capsys.readouterr().out.strip().splitlines()[-1]))
    assert [printed[0]["rows"], printed[1]["rows"], printed[2]["changed_rows"]] == [rows, 0, rows]
    assert main(["usage-table-history", *table]) == 0
    shown = capsys.readouterr().out
    assert "RESTORE" in shown and "DELETE" in shown and "MERGE" in shown
