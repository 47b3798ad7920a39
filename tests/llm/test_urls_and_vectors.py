"""URL rules against plain string tests, and vector search against brute force."""

import numpy as np
from pyspark.sql import functions as F

from churnlens.llm import url_filter, vector_search


def test_rules_fit_hosts_subdomains_and_path_prefixes(spark):
    urls = ["http://A.example.net/en/1?x", "https://example.net/de/", "http://net/", "http://nnet/", "ftp://x.example.com/de/", "http://b.org/fr/x#y",
            "http://b.org/en/net/", "http://example.net", "no address", None, "http://x.com/a.b/cart", "http://x.com/pic.jpg", "http://x.com/pic.jpgs"]  # fictional
    pages = spark.createDataFrame([(k, u) for k, u in enumerate([*urls, urls[0]])], "page_id long, url string")
    judged = url_filter.judge_urls(pages, [url_filter.SECTION_RULES, url_filter.GENERAL_RULES]).orderBy("page_id").collect()
    rules = ["example.net/en/", "net/", "net/", None, "example.com/de/", "org/fr/", None, None, None, None, "*/cart", "*/*.jpg$", None, "example.net/en/"]
    # `*` also spans path segments.
    assert [r.rule for r in judged[:10]] == rules[:10] and judged[11].rule == rules[11] and judged[12].rule is None and judged[13].rule == rules[13]
    assert [judged[k].verdict for k in (0, 1, 3, 8, 9, 11, 12)] == ["allow", "block", "allow", "block", "block", "block", "allow"]
    assert url_filter.judge_urls(pages.limit(0), [url_filter.SECTION_RULES]).count() == 0


def test_patterns_longer_than_a_machine_word():
    rule = "a" * 70 + ".com/" + "b" * 70 + "?c*d"
    automaton = url_filter.compile_rules([rule, "com/"])
    host, path = "a" * 70 + ".com", "/" + "b" * 70
    fits = url_filter.fitting_rules([host, host, "x" + host], [path + "xc--d", path + "c--d", path + "xcd"], automaton)
    assert fits.tolist() == [[True, True], [False, True], [False, True]]


def test_neighbours_against_brute_force(spark):
    vectors = np.random.default_rng(4).normal(size=(1500, 24))
    vectors[100:400] = vectors[100]  # one vector repeated many times
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, []), (None, [1.0] * 24), (0, rows[0][1])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    usable = vector_search.usable_vectors(table, "vec_id", "embedding")
    found = vector_search.nearest_neighbours(usable, usable.where(F.col("vec_id") % 50 == 0)).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        scores = np.round(units @ units[query], 12)
        scores[query] = -2
        best = set(np.lexsort([np.arange(1500), -scores])[:5].tolist())
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5] and all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in own)
        hits += len(best & {r.vec_id for r in own})
    assert hits >= 0.9 * 150
    assert vector_search.nearest_neighbours(usable.limit(0), usable.limit(0)).count() == 0
