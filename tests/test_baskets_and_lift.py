"""Shared buyers against a plain count, and lift against rows ranked one by one, on made-up rows."""

import random
from collections import Counter
from itertools import combinations

import pytest

from churnlens.operators.baskets import bought_together, shared_buyers
from churnlens.operators.lift import lift_by_risk


def test_pairs_of_a_buyer_of_many_items_are_counted_in_blocks(spark):
    draw = random.Random(1)
    bought = [("all", f"i{k}") for k in range(60)] + [(f"u{draw.randrange(30)}", f"i{draw.randrange(60)}") for _ in range(300)] + [("one", "i1"), ("one", "i1")]
    df = spark.createDataFrame(bought, "buyer string, item string")
    own = {}
    for buyer, item in bought:
        own.setdefault(buyer, set()).add(item)
    want = Counter(pair for items in own.values() for pair in combinations(sorted(items), 2))
    assert {(r.item, r.other): r.buyers for r in shared_buyers(df, "buyer", "item", block_items=7).collect()} == want
    ranked = {}
    for (a, b), n in want.items():
        ranked.setdefault(a, []).append((-n, b))
        ranked.setdefault(b, []).append((-n, a))
    best = {(item, k + 1, other, -n) for item, others in ranked.items() for k, (n, other) in enumerate(sorted(others)[:3])}
    assert {tuple(r) for r in bought_together(df, "buyer", "item", 3).collect()} == best
    assert bought_together(df.limit(0), "buyer", "item", 3).count() == 0


@pytest.mark.parametrize(("rows", "scores"), [(1003, 10**6), (1003, 7), (25, 1), (4, 10), (0, 1)])
def test_lift_matches_rows_ranked_one_by_one(spark, rows, scores):
    draw = random.Random(rows + scores)
    scored = [(float(draw.randrange(scores)), draw.random() < 0.3) for _ in range(rows)]
    found = lift_by_risk(spark.createDataFrame(scored, "risk double, churned boolean"), "risk", "churned").orderBy("part").collect()
    sizes = [rows // 10 + (k < rows % 10) for k in range(10)]
    assert [r["rows"] for r in found] == [n for n in sizes if n] and [r["part"] for r in found] == list(range(1, len(found) + 1))
    wanted, end, so_far = sum(c for _, c in scored), 0, 0
    for r in found:
        end += r["rows"]
        so_far += r["found"]
        # Rows that tie at the end of the part may stand in any order.
        last = sorted((s for s, _ in scored), reverse=True)[end - 1]
        sure, tied = sum(c for s, c in scored if s > last), sum(c for s, c in scored if s == last)
        assert sure <= so_far <= sure + tied and so_far <= end
        if wanted:
            assert abs(r["found_share"] - so_far / wanted) < 1e-12 and abs(r["lift"] - r["found"] / r["rows"] / (wanted / rows)) < 1e-9
    assert so_far == wanted


def test_lift_without_churners_is_unknown(spark):
    found = lift_by_risk(spark.createDataFrame([(0.5, False)] * 3, "risk double, churned boolean"), "risk", "churned").collect()
    assert [(r["rows"], r["found"], r["lift"], r["found_share"]) for r in found] == [(1, 0, None, None)] * 3
