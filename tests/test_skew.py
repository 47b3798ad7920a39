"""A customer, user or repeated row holding a third of all rows: results stay exact and whole."""

from pyspark.sql import functions as F

from churnlens.operators.spend import churn_band_report_by_version, churn_by_spend_band
from churnlens.operators.versioning import expand_copies, table_at_version, table_history
from churnlens.schemas import USAGE_SCHEMA
from churnlens.sources.versioned_table import VersionedTable

COLS = USAGE_SCHEMA.fieldNames()
CHANGES_DDL = "version long, change string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in USAGE_SCHEMA.fields)


def usage_row(area, phone, charge=1.0, churned=1, day_min=1.0):
    r = dict.fromkeys(COLS, 1.0)
    r.update(area_code=area, phone_number=phone, state="KS", international_plan="no", voice_mail_plan="no",
             total_day_charge=charge, total_eve_charge=0.0, total_night_charge=0.0, total_day_minutes=day_min,
             churned=churned)
    return tuple(r[c] for c in COLS)


def skewed_usage(spark, n=3000):
    hot = [usage_row(1, "hot", charge=0.01) for _ in range(n // 3)]
    rest = [usage_row(2 + i % 50, f"c{i % 400}", charge=float(i % 7)) for i in range(n - n // 3)]
    return spark.createDataFrame(hot + rest, USAGE_SCHEMA).repartition(16)


def test_report_with_a_hot_customer(spark):
    usage = skewed_usage(spark)
    report = {r["spend_amount"]: r["churn_count"] for r in churn_by_spend_band(usage).collect()}
    assert sum(report.values()) == usage.select("area_code", "phone_number").distinct().count()
    hot_total = 1000 * 0.01
    assert hot_total == 10.0 and report["10 - 19.99"] >= 1


def test_hot_repeated_row_round_trips_through_versions(spark, scratch):
    usage = skewed_usage(spark)
    table = VersionedTable.create(spark, scratch, usage)
    assert table.at_version(0).count() == usage.count()
    table.delete(F.col("phone_number") == "hot", description="phone_number = 'hot'")
    assert table.current().where("phone_number = 'hot'").count() == 0
    assert table.current().count() == usage.count() - 1000
    updates = spark.createDataFrame([(1, 2, "c0", 9.0, 9.0, 9.0, None)], "batch_id bigint, area_code int, phone_number string, total_day_minutes double, total_eve_minutes double, total_intl_calls double, changed_at timestamp")
    table.merge_batches(updates)
    touched = table.current().where("area_code = 2 AND phone_number = 'c0'").collect()
    assert touched and all(r["total_day_minutes"] == 9.0 for r in touched)
    assert table.current().count() == usage.count() - 1000


def test_expand_copies_of_a_very_hot_row(spark):
    counted = spark.createDataFrame([("hot", 200_001), ("cold", 3)], "k string, _copies long")
    got = {r["k"]: r["count"] for r in expand_copies(counted, chunk=1000).groupBy("k").count().collect()}
    assert got == {"hot": 200_001, "cold": 3}


def test_changes_at_unlisted_versions_count_later(spark):
    rows = [
        (0, "add", *usage_row(1, "a", charge=5.0)),
        (1, "add", *usage_row(2, "b", charge=50.0)),
        (2, "remove", *usage_row(1, "a", charge=5.0)),
        (2, "remove", *usage_row(9, "ghost")),
    ]
    changes = spark.createDataFrame(rows, CHANGES_DDL)
    versions = spark.createDataFrame(
        [(0, "WRITE", None, "{}", "t"), (2, "DELETE", None, "{}", "t")],
        "version long, operation string, committed_at timestamp_ntz, parameters string, committed_by string",
    )
    report = sorted(tuple(r) for r in churn_band_report_by_version(changes, versions).collect())
    assert report == [(0, "0 - 9.99", 1), (2, "50 - 59.99", 1)]
    history = {r["version"]: (r["rows_added"], r["rows_removed"], r["rows_after"]) for r in table_history(changes, versions).collect()}
    # All adds minus all removes: the removal of a row that was never there counts too.
    assert history == {0: (1, 0, 1), 2: (0, 2, 0)}
    assert table_at_version(changes, versions, 2).count() == 1
