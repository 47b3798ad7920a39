"""Customer spend and the churned-customer spend-band report.

The report sums charges per customer (shuffle 1, partial aggregation), counts customers
per band (shuffle 2, partial aggregation) and sorts at most twelve rows. Filters and the
six columns it needs reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.money import band_labels, row_charge, spend_band
from churnlens.operators.versioning import row_count_steps, running_total_by_version
from churnlens.schemas import CHURN_LABEL, CUSTOMER_KEY, SPEND_CHARGES, USAGE_COLUMNS, VERSION_COL

REPORT_HEADERS = {"spend_amount": "$ Spend Amount", "churn_count": "Churn Count"}


def filter_churned(df: DataFrame, label: str = CHURN_LABEL) -> DataFrame:
    """Rows of customers labelled as churned."""
    return df.where(F.col(label) == 1)


def customer_spend(
    df: DataFrame, keys: list[str] = CUSTOMER_KEY, charge_cols: list[str] = SPEND_CHARGES
) -> DataFrame:
    """Per customer: total_charges (exact decimal sum of the row charges; NULL if none adds), rows, churned_rows."""
    return df.groupBy(*keys).agg(
        F.sum(row_charge(*charge_cols)).alias("total_charges"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(CHURN_LABEL) == 1).alias("churned_rows"),
    )


def count_by_band(spend: DataFrame, total: str = "total_charges") -> DataFrame:
    """Customers per spend band of their total."""
    return spend.groupBy(spend_band(total).alias("spend_amount")).agg(F.count(F.lit(1)).alias("churn_count"))


def sort_bands(df: DataFrame, band: str = "spend_amount") -> DataFrame:
    """Bands in ascending text order of their label, so '100+' follows '10 - 19.99'."""
    return df.orderBy(F.col(band).asc())


def churn_by_spend_band(usage: DataFrame, keys: list[str] = CUSTOMER_KEY) -> DataFrame:
    """Churned customers per $10 band of their summed day, evening and night charges."""
    churned = filter_churned(usage).select(*keys, *SPEND_CHARGES)
    return sort_bands(count_by_band(customer_spend_totals(churned, keys)))


def customer_spend_totals(df: DataFrame, keys: list[str] = CUSTOMER_KEY) -> DataFrame:
    """Per customer: total_charges only."""
    return df.groupBy(*keys).agg(F.sum(row_charge()).alias("total_charges"))


def with_report_headers(report: DataFrame) -> DataFrame:
    """The report with its display headers, '$ Spend Amount' and 'Churn Count'."""
    return report.withColumnsRenamed(REPORT_HEADERS)


def churn_band_report_by_version(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """The churned-customer report at every listed version, in one pass over the change log.

    Each distinct churned row's copies are tracked across versions (row_count_steps);
    per customer and version the changes of row count and spend are summed, and running
    sums give the customer's band from each change on. A customer then adds one to its
    band from that version until its next change, so the per-version band counts are
    running sums of small per-(version, band) deltas. Nothing is recomputed per version.
    """
    steps = row_count_steps(changes.where(F.col(CHURN_LABEL) == 1), USAGE_COLUMNS)
    charge = row_charge()
    per_customer = steps.groupBy(*CUSTOMER_KEY, VERSION_COL).agg(
        F.sum("step").alias("d_rows"),
        F.sum(F.when(charge.isNotNull(), F.col("step"))).alias("d_priced"),
        F.sum(F.when(charge.isNotNull(), charge * F.col("step"))).alias("d_total"),
    )
    w = Window.partitionBy(*CUSTOMER_KEY).orderBy(VERSION_COL)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = per_customer.select(
        *CUSTOMER_KEY,
        VERSION_COL,
        F.sum("d_rows").over(upto).alias("rows"),
        F.sum(F.coalesce("d_priced", F.lit(0))).over(upto).alias("priced"),
        F.sum(F.coalesce("d_total", F.lit(0))).over(upto).alias("total"),
        F.lead(VERSION_COL).over(w).alias("next_version"),
    )
    banded = state.where(F.col("rows") > 0).select(
        VERSION_COL,
        "next_version",
        spend_band(F.when(F.col("priced") > 0, F.col("total"))).alias("spend_band"),
    )
    enter = banded.select(VERSION_COL, "spend_band", F.lit(1).alias("d"))
    leave = banded.where(F.col("next_version").isNotNull()).select(
        F.col("next_version").alias(VERSION_COL), "spend_band", F.lit(-1).alias("d")
    )
    deltas = enter.unionByName(leave).groupBy(VERSION_COL, "spend_band").agg(F.sum("d").alias("churn_count"))
    grid = versions.select(VERSION_COL, F.explode(F.array(*[F.lit(b) for b in band_labels()])).alias("spend_band"))
    counts = running_total_by_version(grid, deltas, "churn_count", partition=["spend_band"])
    return counts.where(F.col("churn_count") > 0).select(
        F.col(VERSION_COL).cast("long").alias(VERSION_COL),
        "spend_band",
        F.col("churn_count").cast("long").alias("churn_count"),
    )
