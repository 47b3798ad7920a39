"""Row rules on small hand-built rows, odd values included."""

from decimal import Decimal

from pyspark.sql import functions as F

from churnlens.functions.clickstream import bot_flag, event_hour_start, mobile_flag, parse_event_time, prefer_non_empty
from churnlens.functions.csv_fields import field_count, parse_usage_line, strip_trailing_cr
from churnlens.functions.money import band_labels, row_charge, spend_band
from churnlens.operators.spend import churn_by_spend_band, sort_bands, with_report_headers
from churnlens.schemas import USAGE_SCHEMA


def test_spend_band_edges(spark):
    values = [("0",), ("9.99",), ("10",), ("99.99",), ("100",), ("9.995",), ("99.995",), ("-1",), (None,)]
    df = spark.createDataFrame(values, "t string").select(F.col("t").cast("decimal(18,6)").alias("t"))
    got = [r[0] for r in df.select(spend_band("t")).collect()]
    assert got == ["0 - 9.99", "0 - 9.99", "10 - 19.99", "90 - 99.99", "100+", "0", "0", "0", "0"]


def test_band_labels_cover_every_range():
    labels = band_labels()
    assert labels[0] == "0 - 9.99" and labels[9] == "90 - 99.99" and labels[-2:] == ["100+", "0"]
    assert len(labels) == 12


def test_row_charge_is_exact_decimal(spark):
    df = spark.createDataFrame([(4.6, 3.8, 1.6), (1.0, None, 2.0), (float("nan"), 1.0, 1.0)], "d double, e double, n double")
    got = [r[0] for r in df.select(row_charge("d", "e", "n")).collect()]
    assert got == [Decimal("10.000000"), None, None]


def test_report_sorts_as_text_and_sums_per_customer(spark):
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in USAGE_SCHEMA.fields)
    base = dict.fromkeys(USAGE_SCHEMA.fieldNames())

    def row(area, phone, day, eve, night, churned):
        r = dict(base, area_code=area, phone_number=phone, total_day_charge=day, total_eve_charge=eve,
                 total_night_charge=night, churned=churned)
        return tuple(r[c] for c in USAGE_SCHEMA.fieldNames())

    rows = [
        row(1, "a", 1.0, 2.0, 3.0, 1),
        row(1, "a", 5.0, None, 5.0, 1),  # a NULL term drops the whole row
        row(2, "a", 50.0, 50.0, 1.0, 1),  # same phone, other area: another customer
        row(3, "b", 4.6, 3.8, 1.6, 1),  # exactly 10 as decimals
        row(4, "c", 30.0, 0.0, 0.0, 0),  # not churned
        row(5, "d", None, 1.0, 1.0, 1),  # nothing adds: NULL total, band '0'
    ]
    report = churn_by_spend_band(spark.createDataFrame(rows, cols))
    assert [tuple(r) for r in report.collect()] == [("0", 1), ("0 - 9.99", 1), ("10 - 19.99", 1), ("100+", 1)]
    assert with_report_headers(report).columns == ["$ Spend Amount", "Churn Count"]


def test_sort_bands_text_order(spark):
    df = spark.createDataFrame([("20 - 29.99",), ("100+",), ("10 - 19.99",), ("0",)], "spend_amount string")
    assert [r[0] for r in sort_bands(df).collect()] == ["0", "10 - 19.99", "100+", "20 - 29.99"]


def test_bot_flag_is_case_sensitive_like(spark):
    agents = ["Examplebot", "ia-archiver", "curl/8.0", "ExampleBot", "slurp", "", None, "Wget/1.2", "a-spider", "slurpr"]
    df = spark.createDataFrame([(a,) for a in agents], "ua string")
    got = [r[0] for r in df.select(bot_flag("ua")).collect()]
    assert got == [1, 1, 1, 0, 0, 0, 0, 0, 1, 1]


def test_bot_flag_extra_tokens(spark):
    df = spark.createDataFrame([("acme seo checker",)], "ua string")
    assert df.select(bot_flag("ua"), bot_flag("ua", ["acme seo"])).first() == (0, 1)


def test_mobile_flag_rules(spark):
    pairs = [("blackberry 10", None), (None, "amazon silk"), ("Android", "Mobile Safari"), (None, None),
             ("ios", "x"), ("linux", "mobile safari"), ("windows phone", None)]
    df = spark.createDataFrame(pairs, "os string, browser string")
    assert [r[0] for r in df.select(mobile_flag("os", "browser")).collect()] == [1, 1, 0, 0, 1, 1, 1]


def test_prefer_non_empty(spark):
    df = spark.createDataFrame([("", "d"), (None, "d"), (" ", "d"), ("", None), ("ig-1", "d")], "a string, b string")
    assert [r[0] for r in df.select(prefer_non_empty("a", "b")).collect()] == ["d", "d", " ", None, "ig-1"]


def test_event_time_forms(spark):
    times = ["2026-03-02 10:11:12", "2026-03-02T10:11:12Z", "2026-02-30 10:00:00", "2026-03-02 10:11", "x", None,
             "2026-03-02 10:11:60"]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    got = [r[0] for r in df.select(parse_event_time("t").cast("string")).collect()]
    assert got == ["2026-03-02 10:11:12", "2026-03-02 10:11:12", None, None, None, None, None]
    hours = [r[0] for r in df.select(event_hour_start("t").cast("string")).collect()]
    assert hours[:2] == ["2026-03-02 10:00:00", "2026-03-02 10:00:00"]


def test_csv_fields(spark):
    # made-up export lines for the test, with the usual defects
    lines = [
        '415,382-4657,"KS",128,no,yes,25,265.1,110,45.07,197.4,99,16.78,244.7,91,11.01,10,3,2.7,1,0\r',
        "415,382-4657, KS ,n/a,Yes, yes,True, 12.5 ,,1,1,1,1,1,1,1,1,1,1,1,1,extra,fields",
        "415,382-4657,OH,1",
        ' 408 ,1,"a,b",1,no,no,1,1,1,1,1,1,1,1,1,1,1,1,1,1,1.0',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string").select(strip_trailing_cr("line").alias("line"))
    counts = [r[0] for r in df.select(field_count("line")).collect()]
    assert counts == [21, 23, 4, 21]
    parsed = df.select(*parse_usage_line("line")).collect()
    assert parsed[0]["state"] == "KS" and parsed[0]["churned"] == 0 and parsed[0]["total_day_charge"] == 45.07
    assert parsed[1]["state"] == " KS " and parsed[1]["account_length"] is None
    assert parsed[1]["voice_mail_plan"] == " yes" and parsed[1]["number_vmail_messages"] is None
    assert parsed[1]["total_day_minutes"] == 12.5 and parsed[1]["total_day_calls"] is None
    assert parsed[1]["churned"] == 1
    assert parsed[2]["account_length"] == 1.0 and parsed[2]["churned"] is None
    assert parsed[3]["area_code"] == 408 and parsed[3]["state"] == "a,b" and parsed[3]["churned"] is None


def test_wall_clock_differences_ignore_the_session_time_zone(spark):
    from churnlens.functions.clickstream import landing_hour_start, wall_clock_seconds

    df = spark.createDataFrame([("2026-03-08 01:13:14", "2026-03-08", "23")], "t string, d string, h string")
    span = (wall_clock_seconds(landing_hour_start("d", "h")) - wall_clock_seconds(event_hour_start("t"))) / 3600
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Los_Angeles", "Europe/Berlin"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(span).first()[0] == 22.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
