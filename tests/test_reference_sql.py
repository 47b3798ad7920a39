"""Every job with reference SQL returns the same rows as that SQL, on regular and odd data."""

import importlib

import pytest

from churnlens.plans.reference_sql import reference_sql_names
from compare import assert_same

MODULES = [
    "churnlens.plans.usage_reports",
    "churnlens.plans.usage_versions",
    "churnlens.plans.usage_ingest",
    "churnlens.plans.checkout_reports",
    "churnlens.plans.browser_journeys",
    "churnlens.plans.checkout_fact",
    "churnlens.plans.churn_model",
    "churnlens.streaming.jobs",
    "churnlens.streaming.visits",
]


def job(name: str):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, sf001, name):
    assert_same(job(name)(spark, sf001), name, sf001)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(job(name)(spark, odd), name, odd)
