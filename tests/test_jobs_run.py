"""Every job runs to completion on the odd tables (NULLs, repeated rows, repeated keys) with a stable schema."""

import importlib
import inspect

import pytest

MODULES = [
    "churnlens.plans.usage_reports",
    "churnlens.plans.usage_versions",
    "churnlens.plans.usage_ingest",
    "churnlens.plans.browser_journeys",
    "churnlens.plans.checkout_reports",
    "churnlens.plans.checkout_fact",
    "churnlens.plans.churn_model",
    "churnlens.streaming.jobs",
    "churnlens.streaming.visits",
]

def jobs():
    found = []
    for m in MODULES:
        mod = importlib.import_module(m)
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == m and not name.startswith("_") and name != "run_training":
                first, second, *others = [*inspect.signature(fn).parameters.values(), None, None]
                if (getattr(first, "name", ""), getattr(second, "name", "")) == ("spark", "data_dir") and all(p is None or p.default is not p.empty for p in others):
                    found.append(pytest.param(fn, id=name))
    return found


@pytest.mark.parametrize("job", jobs())
def test_job_runs_on_odd_rows(spark, odd, job):
    df = job(spark, odd)
    assert len(set(df.columns)) == len(df.columns) > 0
    df.write.format("noop").mode("overwrite").save()
