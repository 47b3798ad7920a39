"""Loading made-up export files into a versioned usage table: once, whole, and with every line accounted for."""

import os

import pytest

from churnlens.schemas import USAGE_FIELDS, USAGE_SCHEMA
from churnlens.sources.usage_files import load_new_files, loaded_files, rejected_lines
from churnlens.sources.versioned_table import VersionedTable

HEADER = ",".join(name for name, _ in USAGE_FIELDS)


def line(phone, **values):
    return ",".join({"area_code": "415", "phone_number": phone, "state": "KS", "churned": "0", **values}.get(name, "1") for name, _ in USAGE_FIELDS)


@pytest.fixture()
def delivered(tmp_path):
    folder = tmp_path / "export"
    folder.mkdir()
    short = line("short").rsplit(",", 1)[0]
    files = {
        "a 1.csv": [HEADER, line("a"), line("a"), "", " ", short, line(""), line("b", churned="n/a"), line("c", account_length="n/a")],
        "b[1].csv": [HEADER.title() + "\r", line("d", state='"K,S"') + "\r", "\r"],
        "only_header.csv": [HEADER],
    }
    for name, lines in files.items():
        (folder / name).write_text("".join(x + "\n" for x in lines), newline="")
    (folder / "empty.csv").write_text("")
    return str(folder)


def loaded(df):
    return sorted(map(tuple, df.collect()))


def test_files_load_once_and_every_line_is_accounted_for(spark, scratch, delivered):
    table = VersionedTable.create(spark, scratch, spark.createDataFrame([], USAGE_SCHEMA))
    first = loaded(load_new_files(table, delivered))
    assert first == [("a 1.csv", 1, 3, 4), ("b[1].csv", 1, 1, 0), ("empty.csv", 1, 0, 0), ("only_header.csv", 1, 0, 0)]
    rows = sorted((r.phone_number, r.state, r.account_length) for r in table.current().collect())
    assert rows == [("a", "KS", 1.0), ("a", "KS", 1.0), ("c", "KS", None), ("d", "K,S", 1.0)]
    reasons = sorted((r.file_name, r.reason, r.fields) for r in rejected_lines(table).collect())
    assert reasons == [("a 1.csv", "no customer or label", 21)] * 2 + [("a 1.csv", "number of fields", 1), ("a 1.csv", "number of fields", 20)]
    assert load_new_files(table, delivered).collect() == [] and table.latest_version() == 1
    with open(os.path.join(delivered, "late.csv"), "w") as f:
        f.write(f"{HEADER}\n{line('e')}")
    assert loaded(load_new_files(table, delivered)) == [("late.csv", 2, 1, 0)]
    assert table.current().count() == 5 and loaded_files(table).count() == 5
    assert [h["operation"] for h in table.history().collect()] == ["WRITE"] * 3


def test_a_load_that_stops_before_its_record_is_repeated_whole(spark, scratch, delivered, monkeypatch):
    table = VersionedTable.create(spark, scratch, spark.createDataFrame([], USAGE_SCHEMA))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(table, "_record", stop)
        with pytest.raises(RuntimeError):
            load_new_files(table, delivered)
    assert table.current().count() == 0 and loaded_files(table).count() == 0 and rejected_lines(table).count() == 0
    assert sum(r[2] for r in loaded(load_new_files(table, delivered))) == 4
    assert table.current().count() == 4 and rejected_lines(table).count() == 4


def test_large_files_lose_only_their_header(spark, scratch, tmp_path):
    for name in ("x.csv", "y.csv"):
        (tmp_path / name).write_text("\n".join([HEADER, *(line(f"p{k}") for k in range(3000))]))
    table = VersionedTable.create(spark, scratch, spark.createDataFrame([], USAGE_SCHEMA))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # several blocks per file
    try:
        assert loaded(load_new_files(table, str(tmp_path))) == [("x.csv", 1, 3000, 0), ("y.csv", 1, 3000, 0)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
