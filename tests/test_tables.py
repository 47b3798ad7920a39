"""Versioned table, merges, partition overwrites and compaction on small hand-built tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.errors import PySparkException

from churnlens.operators.merge import MergeConflictError, merge_rows
from churnlens.operators.versioning import expand_copies, table_at_version, version_diff
from churnlens.plans.checkout_fact import FACT_COLUMNS, load_checkout_fact, read_fact
from churnlens.schemas import CHECKOUT_SCHEMA, USAGE_SCHEMA
from churnlens.sources.sinks import compact_table
from churnlens.sources.versioned_table import VersionedTable

COLS = USAGE_SCHEMA.fieldNames()
UPDATES_DDL = "batch_id bigint, area_code int, phone_number string, total_day_minutes double, total_eve_minutes double, total_intl_calls double, changed_at timestamp"


def usage_row(area, phone, state="KS", day_min=1.0, eve_min=2.0, intl_calls=3.0, churned=0):
    r = dict.fromkeys(COLS, 1.0)
    r.update(area_code=area, phone_number=phone, state=state, international_plan="no", voice_mail_plan="no",
             total_day_minutes=day_min, total_eve_minutes=eve_min, total_intl_calls=intl_calls, churned=churned)
    return tuple(r[c] for c in COLS)


def usage(spark, rows):
    return spark.createDataFrame(rows, USAGE_SCHEMA)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_expand_copies_splits_hot_rows(spark):
    counted = spark.createDataFrame([("a", 5), ("b", 1), ("c", 0)], "k string, _copies long")
    assert bag(expand_copies(counted, chunk=2)) == [("a",)] * 5 + [("b",)]


def test_versions_round_trip_with_duplicates_and_nulls(spark, scratch):
    rows = [usage_row(1, "a"), usage_row(1, "a"), usage_row(2, None, state=None), usage_row(3, "c", day_min=None)]
    table = VersionedTable.create(spark, scratch, usage(spark, rows))
    assert bag(table.at_version(0)) == bag(usage(spark, rows))
    table.delete(F.col("state") == "KS", description="state = 'KS'")
    assert bag(table.current()) == bag(usage(spark, [rows[2]]))
    table.delete()
    assert table.current().count() == 0 and table.current().columns == COLS
    history = table.history().collect()
    assert [h["version"] for h in history] == [2, 1, 0]
    assert [h["rows_after"] for h in history] == [0, 1, 4]
    assert [h["operation"] for h in history] == ["DELETE", "DELETE", "WRITE"]
    with pytest.raises(ValueError):
        table.at_version(9)


def test_restore_records_once(spark, scratch):
    rows = [usage_row(1, "a"), usage_row(1, "a"), usage_row(2, "b")]
    table = VersionedTable.create(spark, scratch, usage(spark, rows))
    table.delete()
    v = table.restore(0, request="undo the delete")
    assert v == 2 and bag(table.current()) == bag(usage(spark, rows))
    assert table.restore(0, request="undo the delete") == 2
    assert table.latest_version() == 2
    changes = table.version_changes(2).collect()
    assert sorted((r["phone_number"], r["change"], r["copies"]) for r in changes) == [("a", "add", 2), ("b", "add", 1)]


def test_a_new_request_for_the_same_version_records_a_version_without_rows(spark, scratch):
    table = VersionedTable.create(spark, scratch, usage(spark, [usage_row(1, "a"), usage_row(1, "a")]))
    table.delete()
    assert [table.restore(0, request="first"), table.restore(0, request="second"), table.restore(0)] == [2, 3, 4]
    assert table.version_changes(2).count() == 1
    assert table.version_changes(3).count() == table.version_changes(4).count() == 0
    assert table.current().count() == 2


def test_rows_of_a_failed_commit_are_never_read(spark, scratch):
    rows = [usage_row(1, "a"), usage_row(2, "b")]
    table = VersionedTable.create(spark, scratch, usage(spark, rows))
    # A delete that stopped after its change rows were written and before it was recorded.
    table._write_changes(usage(spark, rows[:1]).select(F.lit(1).cast("long").alias("version"), F.lit("remove").alias("change"), "*"))
    assert bag(table.current()) == bag(usage(spark, rows))
    assert table.delete(F.col("state") == "none such") == 1
    assert bag(table.current()) == bag(usage(spark, rows))
    assert table.version_changes(1).count() == 0


def test_jobs_change_one_lasting_table(spark, sf0001, scratch):
    from churnlens.plans import usage_versions as jobs

    start = spark.read.parquet(f"{sf0001}/phone_usage.parquet")
    batches = [r[0] for r in spark.read.parquet(f"{sf0001}/usage_updates.parquet").select("batch_id").distinct().orderBy("batch_id").collect()]
    for batch in batches[:2]:
        merged = jobs.merge_usage_updates(spark, sf0001, batch, path=scratch)
    assert merged.count() == start.count()
    assert jobs.delete_usage_rows(spark, sf0001, path=scratch).count() == 0
    jobs.restore_usage_version(spark, sf0001, 0, path=scratch)
    assert bag(VersionedTable(spark, scratch).current()) == bag(start.select(*COLS))
    history = jobs.usage_table_history(spark, sf0001, path=scratch).collect()
    assert [h["operation"] for h in history] == ["RESTORE", "DELETE", "MERGE", "MERGE", "CONVERT"]


def test_maintenance_goes_on_after_a_crash_at_any_step(spark, sf0001, scratch, monkeypatch):
    from churnlens.plans import usage_versions as jobs

    before = jobs.usage_table_history(spark, sf0001).collect()
    record, allowed = VersionedTable._record, 0

    def stopping(self, *args):
        nonlocal allowed
        if allowed == 0:
            raise RuntimeError("stopped")
        allowed -= 1
        record(self, *args)

    with monkeypatch.context() as patched:
        patched.setattr(VersionedTable, "_record", stopping)
        for steps in (0, 1, 1):
            allowed = steps
            with pytest.raises(RuntimeError):
                jobs.maintain_usage_table(spark, sf0001, path=scratch)
    history = jobs.maintain_usage_table(spark, sf0001, path=scratch).collect()
    batches = spark.read.parquet(f"{sf0001}/usage_updates.parquet").select("batch_id").distinct().count()
    assert [h["operation"] for h in history[: batches + 2]] == ["RESTORE", "DELETE"] + ["MERGE"] * batches
    assert [(h["version"], h["rows_after"]) for h in history[batches + 2 :]] == [(h["version"], h["rows_after"]) for h in before]
    assert {h["rows_after"] for h in history[2 : batches + 2]} == {before[0]["rows_after"]} == {history[0]["rows_after"]}
    assert jobs.maintain_usage_table(spark, sf0001, path=scratch).collect() == history
    table = VersionedTable(spark, scratch)
    assert bag(table.current()) == bag(table.at_version(history[2]["version"]))


def test_restore_continues_a_log_in_place(spark, sf0001, scratch):
    from churnlens.plans import usage_versions as jobs

    jobs.restore_usage_version(spark, sf0001, 0, path=scratch)
    table = VersionedTable(spark, scratch)
    assert bag(table.current()) == bag(jobs.usage_table_at_version(spark, sf0001, 0))
    stored = spark.read.parquet(table.changes_path)
    assert [r[0] for r in stored.select("version").distinct().collect()] == [table.latest_version()]


def test_version_diff_swaps(spark):
    changes = spark.createDataFrame(
        [(0, "add", *usage_row(1, "a")), (0, "add", *usage_row(1, "a")), (1, "remove", *usage_row(1, "a"))],
        "version long, change string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in USAGE_SCHEMA.fields),
    )
    versions = spark.createDataFrame([(0,), (1,)], "version long")
    ab = version_diff(changes, versions, 0, 1).select("change", "copies").collect()
    ba = version_diff(changes, versions, 1, 0).select("change", "copies").collect()
    assert [tuple(r) for r in ab] == [("remove", 1)] and [tuple(r) for r in ba] == [("add", 1)]
    assert version_diff(changes, versions, 1, 1).count() == 0
    assert table_at_version(changes, versions, 1).count() == 1


def test_merge_batches_semantics(spark, scratch):
    rows = [usage_row(1, "a"), usage_row(1, "a"), usage_row(2, "b"), usage_row(3, None)]
    table = VersionedTable.create(spark, scratch, usage(spark, rows))
    updates = spark.createDataFrame(
        [
            (1, 1, "a", 10.0, None, 30.0, None),  # NULL overwrites
            (1, 1, "a", 10.0, None, 30.0, None),  # identical row counts once
            (1, 9, "zz", 5.0, 5.0, 5.0, None),  # unmatched: ignored
            (1, 3, None, 7.0, 7.0, 7.0, None),  # NULL key never matches
            (2, 2, "b", 20.0, 21.0, 22.0, None),
            (3, 1, "a", 11.0, 12.0, 13.0, None),
        ],
        UPDATES_DDL,
    )
    assert table.merge_batches(updates) == [1, 2, 3]
    got = {(r["area_code"], r["phone_number"]): r for r in table.current().collect()}
    assert table.current().count() == 4
    assert (got[(1, "a")]["total_day_minutes"], got[(1, "a")]["total_eve_minutes"]) == (11.0, 12.0)
    assert (got[(2, "b")]["total_day_minutes"], got[(2, "b")]["total_intl_calls"]) == (20.0, 22.0)
    assert got[(3, None)]["total_day_minutes"] == 1.0
    v1 = table.at_version(1).where("area_code = 1").collect()
    assert {(r["total_day_minutes"], r["total_eve_minutes"]) for r in v1} == {(10.0, None)}
    assert table.merge_batches(updates) == []
    assert table.latest_version() == 3


def test_a_merge_of_many_batches_writes_few_files(spark, scratch):
    customers = [f"c{k}" for k in range(40)]
    table = VersionedTable.create(spark, scratch, usage(spark, [usage_row(1, c) for c in customers]))
    batches = range(1, 31)
    updates = spark.createDataFrame([(b, 1, c, 10.0 + b, 1.0, 1.0, None) for b in batches for c in customers], UPDATES_DDL)
    files = {path: set(spark.read.parquet(path).inputFiles()) for path in (table.changes_path, table.versions_path)}
    assert table.merge_batches(updates) == list(batches)
    added = {path: set(spark.read.parquet(path).inputFiles()) - old for path, old in files.items()}
    assert len(added[table.changes_path]) == len(batches)
    assert len(added[table.versions_path]) == 1
    history = {r["version"]: (r["operation"], r["rows_added"], r["rows_removed"], r["rows_after"]) for r in table.history().collect()}
    assert history == {0: ("WRITE", 40, 0, 40)} | {b: ("MERGE", 40, 40, 40) for b in batches}
    assert {r[0] for r in table.at_version(7).select("total_day_minutes").collect()} == {17.0}


def test_merge_conflict_stops_after_earlier_batches(spark, scratch):
    table = VersionedTable.create(spark, scratch, usage(spark, [usage_row(1, "a")]))
    updates = spark.createDataFrame(
        [(1, 1, "a", 10.0, 1.0, 1.0, None), (2, 1, "a", 20.0, 1.0, 1.0, None), (2, 1, "a", 21.0, 1.0, 1.0, None),
         (2, 8, "q", 1.0, 1.0, 1.0, None), (2, 8, "q", 2.0, 1.0, 1.0, None)],
        UPDATES_DDL,
    )
    with pytest.raises(MergeConflictError):
        table.merge_batches(updates)
    assert table.latest_version() == 1
    assert table.current().first()["total_day_minutes"] == 10.0


def test_merge_rows_without_versions(spark):
    target = usage(spark, [usage_row(1, "a"), usage_row(1, "a"), usage_row(2, "b")])
    source = spark.createDataFrame([(1, "a", None, 5.0, 6.0)], "area_code int, phone_number string, total_day_minutes double, total_eve_minutes double, total_intl_calls double")
    got = merge_rows(target, source).where("area_code = 1").collect()
    assert len(got) == 2 and all(r["total_day_minutes"] is None and r["total_eve_minutes"] == 5.0 for r in got)
    twice = spark.createDataFrame([(1, "a", 1.0, 5.0, 6.0), (1, "a", 2.0, 5.0, 6.0)], source.schema)
    with pytest.raises(PySparkException):
        merge_rows(target, twice).collect()


def test_partition_overwrite_keeps_other_hours(spark, scratch):
    def events(hour, ids):
        rows = []
        for i in ids:
            r = dict.fromkeys(CHECKOUT_SCHEMA.fieldNames(), "")
            r.update(event_id=str(i), event_date="2026-03-02", event_hour=hour, user_agent="curl/8.0")
            rows.append(tuple(r[c] for c in CHECKOUT_SCHEMA.fieldNames()))
        return spark.createDataFrame(rows, CHECKOUT_SCHEMA)

    load_checkout_fact(events("00", [1, 2]), scratch, "2026-03-02", "00")
    load_checkout_fact(events("01", [3]), scratch, "2026-03-02", "01")
    load_checkout_fact(events("00", [1, 2]), scratch, "2026-03-02", "00")
    load_checkout_fact(events("00", [])  , scratch, "2026-03-02", "00")
    fact = read_fact(spark, scratch)
    assert fact.columns == FACT_COLUMNS and len(FACT_COLUMNS) == 66
    assert sorted((r["hr"], r["event_id"], r["bot_flag"]) for r in fact.collect()) == [("00", "1", 1), ("00", "2", 1), ("01", "3", 1)]


def test_compaction_keeps_rows_and_file_limit(spark, scratch):
    rows = [usage_row(i % 5, str(i)) for i in range(200)] + [usage_row(1, "1")]
    df = usage(spark, rows).repartition(16)
    compact_table(df, scratch, ["area_code", "phone_number"], 4)
    back = spark.read.schema(USAGE_SCHEMA).parquet(scratch)
    assert bag(back) == bag(df)
    assert len(back.inputFiles()) <= 4


def test_compaction_splits_a_hot_customer_and_keeps_the_order(spark, scratch):
    rows = [usage_row(5, "hot", day_min=float(i)) for i in range(400)] + [usage_row(i % 10, "x") for i in range(100)]
    compact_table(usage(spark, rows), scratch, ["area_code", "phone_number"], 4)
    files = sorted(spark.read.parquet(scratch).inputFiles())
    keys = [[tuple(r) for r in spark.read.parquet(f).select("area_code", "phone_number").collect()] for f in files]
    assert sum(keys, []) == sorted((r[0], r[1]) for r in rows)
    assert sum((5, "hot") in k for k in keys) > 1


def test_usage_files_load_by_position(spark, scratch):
    # made-up export lines; the header names are wrong on purpose
    line = '415,"K\\",KS,' + ",".join(["1"] * 17) + ",0"
    spark.createDataFrame([(",".join(["h"] * 21) + "\n" + line,)], "value string").coalesce(1).write.text(f"{scratch}/csv")
    from churnlens.plans.usage_ingest import load_usage_files

    rows = load_usage_files(spark, f"{scratch}/csv", f"{scratch}/table").collect()
    assert [(r["area_code"], r["phone_number"], r["state"], r["churned"]) for r in rows] == [(415, "K\\", "KS", 0)]


def test_snapshot_reads_match_log_replay(spark, scratch):
    rows = [usage_row(1, "a"), usage_row(1, "a"), usage_row(2, "b"), usage_row(3, None, state=None)]
    table = VersionedTable.create(spark, scratch, usage(spark, rows))
    table.delete(F.col("area_code") == 2, description="area_code = 2")
    before = {v: bag(table.at_version(v)) for v in (0, 1)}
    assert table.snapshot() == 1 and table.snapshot_versions() == [1]
    updates = spark.createDataFrame([(1, 1, "a", 9.0, 9.0, 9.0, None)], UPDATES_DDL)
    table.merge_batches(updates)
    table.delete(F.col("state").isNull(), description="state IS NULL")
    assert {v: bag(table.at_version(v)) for v in (0, 1)} == before
    assert table.snapshot(2) == 2
    from churnlens.operators.versioning import table_at_version as replay

    for v in range(4):
        assert bag(table.at_version(v)) == bag(replay(table.changes(), table.versions(), v))
    assert [r["total_day_minutes"] for r in table.current().collect()] == [9.0, 9.0]


def test_converted_table_reads_its_base_in_place(spark, scratch):
    rows = [usage_row(1, "a"), usage_row(1, "a"), usage_row(2, "b"), usage_row(3, None, state=None)]
    base = f"{scratch}-base"
    usage(spark, rows).write.parquet(base)
    table = VersionedTable.convert(spark, scratch, base)
    assert bag(table.current()) == bag(usage(spark, rows))
    assert [h["operation"] for h in table.history().collect()] == ["CONVERT"]
    updates = spark.createDataFrame([(1, 1, "a", 10.0, None, 30.0, None)], UPDATES_DDL)
    assert table.merge_batches(updates) == [1]
    table.delete(F.col("area_code") == 2, description="area_code = 2")
    got = bag(table.current())
    assert len(got) == 3 and {r[7] for r in got if r[0] == 1} == {10.0}
    assert bag(table.at_version(0)) == bag(usage(spark, rows))
    history = {h["version"]: (h["operation"], h["rows_after"]) for h in table.history().collect()}
    assert history == {0: ("CONVERT", 4), 1: ("MERGE", 4), 2: ("DELETE", 3)}
    assert bag(spark.read.parquet(base)) == bag(usage(spark, rows))


def test_existing_table_is_never_overwritten(spark, scratch):
    rows = [usage_row(1, "a")]
    table = VersionedTable.create(spark, scratch, usage(spark, rows))
    base = f"{scratch}-base"
    usage(spark, rows).write.parquet(base)
    with pytest.raises(FileExistsError):
        VersionedTable.create(spark, scratch, usage(spark, rows + rows))
    with pytest.raises(FileExistsError):
        VersionedTable.convert(spark, scratch, base)
    assert bag(table.current()) == bag(usage(spark, rows)) and table.latest_version() == 0


def test_fact_file_layout_lists_every_partition(spark, sf0001, scratch):
    from churnlens.plans.checkout_fact import checkout_fact_file_layout

    layout = checkout_fact_file_layout(spark, sf0001, fact_path=scratch).collect()
    events = spark.read.parquet(f"{sf0001}/checkout_events.parquet")
    hours = {(r[0], r[1]) for r in events.select("event_date", "event_hour").distinct().collect()}
    assert {(r["dt"], r["hr"]) for r in layout} == hours
    assert all(r["event"] == "checkout" and r["files"] >= 1 and r["bytes"] > 0 for r in layout)
