"""Spend arithmetic: exact decimal charges and the $10 spend bands."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.schemas import SPEND_CHARGES

# Charges are dollars with cents; summing them as binary floats puts totals such as
# 4.6 + 3.8 + 1.6 into the gap between two bands, so every charge is added as a decimal.
MONEY_TYPE = "decimal(18,6)"

# Band labels: ten closed $10 ranges, then everything from $100 up.
BAND_WIDTH = 10
BAND_TOP = 100
OTHER_BAND = "0"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_money(c: str | Column) -> Column:
    """A double charge as an exact decimal; NaN and infinities become NULL."""
    return _col(c).try_cast(MONEY_TYPE)


def row_charge(*charges: str | Column) -> Column:
    """Day + evening + night charge of one row, as a decimal; NULL if any term is NULL."""
    cols = charges or tuple(SPEND_CHARGES)
    total = as_money(cols[0])
    for c in cols[1:]:
        total = total + as_money(c)
    return total


def band_labels() -> list[str]:
    """Every label spend_band can return, in the order of the ranges."""
    cents = Decimal("0.01")
    labels = [f"{lo} - {Decimal(lo + BAND_WIDTH) - cents}" for lo in range(0, BAND_TOP, BAND_WIDTH)]
    return labels + [f"{BAND_TOP}+", OTHER_BAND]


def spend_band(total: str | Column) -> Column:
    """Band label of a spend total.

    Each range is closed at both ends ('0 - 9.99' holds 0 <= t <= 9.99), so values in
    the gaps (9.995), negatives and NULL fall through to '0'.
    """
    t = _col(total)
    cents = Decimal("0.01")
    expr = F.when(t >= F.lit(Decimal(BAND_TOP)), F.lit(f"{BAND_TOP}+"))
    for lo in range(0, BAND_TOP, BAND_WIDTH):
        hi = Decimal(lo + BAND_WIDTH) - cents
        expr = expr.when((t >= F.lit(Decimal(lo))) & (t <= F.lit(hi)), F.lit(f"{lo} - {hi}"))
    return expr.otherwise(F.lit(OTHER_BAND))
