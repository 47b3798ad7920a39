"""The text operators against plain versions of their rules, on small made-up documents.

Every table holds NULLs, empty and repeated texts, repeated rows and extra columns whose
names operators also use.
"""

import hashlib
import itertools
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlens.llm import exact_dedup, language_id, license_rules, license_scan, packing, pii, repeated_passages, shingle_join, shingles, source_mix

SCHEMA = "doc_id long, text string, lang string, source string, rank int, component string, row string, size string"


def words(count, seed, vocabulary=500):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(count))


def edited(text, every):
    return " ".join("changed" if k % every == 5 else w for k, w in enumerate(text.split()))


LONG = words(400, 1)
TEXTS = [
    LONG, LONG, LONG + " end", edited(LONG, 120), edited(LONG, 20), words(90, 2), words(90, 2).upper(), "",
    None, "one two", "One  two", " ", "a b c d e", "x" * 3000, words(300, 3) + LONG, "É é ß 漢字", "one two",
]  # made up; upper case, blanks and copies are on purpose


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", None if k % 5 == 0 else f"s{k % 3}", 1, "c", "r", "x") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", None, None, 1, "c", "r", "x")], SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_components(texts):
    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()

    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    component[b] = min(component[a], component[b])
    return {k: (len(s), component[k]) for k, s in enumerate(sets)}


def test_near_duplicates_match_a_pairwise_comparison(docs):
    found = {r[0]: (r[1], r[2]) for r in shingle_join.similar_documents(docs).collect() if r[0] is not None}
    assert found == plain_components(TEXTS)


def test_a_chain_of_edits_is_one_component(spark):
    texts = [words(200, 7).split()]
    for step in range(12):
        texts.append([f"new{step}" if k == 15 * step + 7 else w for k, w in enumerate(texts[-1])])
    texts = [" ".join(t) for t in reversed(texts)] + [words(200, 8)]
    chain = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r[0]: (r[1], r[2]) for r in shingle_join.similar_documents(chain).collect()} == plain_components(texts)


def test_sets_without_near_partner_are_compared_once(spark, monkeypatch):
    compared, in_cells = [], shingles.in_cells

    def counted(rows):
        compared.append(rows.count())
        return in_cells(rows)

    monkeypatch.setattr(shingles, "in_cells", counted)
    # Texts that quote one long passage without being near duplicates, and texts of which some are.
    quoting = [f"{words(165, 1, 5000)} {words(35, seed, 5000)}" for seed in range(2, 10)]
    docs = spark.createDataFrame(list(enumerate(quoting)), "doc_id long, text string")
    assert {r[0]: (r[1], r[2]) for r in shingle_join.similar_documents(docs).collect()} == plain_components(quoting)
    assert compared[0] > 0 and compared[1] == 0
    edits = [edited(t, every) for t in quoting[:3] for every in (60, 45)]
    docs = spark.createDataFrame(list(enumerate([*quoting, *edits, None, "", quoting[0]])), "doc_id long, text string")
    assert {r[0]: (r[1], r[2]) for r in shingle_join.similar_documents(docs).collect()} == plain_components([*quoting, *edits, None, "", quoting[0]])


def test_sketch_parts_are_sorted_once(spark, docs):
    plan = shingle_join.part_groups(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == plan.count("Window [") == 1


def test_sketches_never_exceed_the_difference_of_sets():
    a, b = shingles.shingle_sets([LONG, edited(LONG, 40)], 5)
    one, two = shingles.sketch(a), shingles.sketch(b)
    size = min(len(one), len(two))
    bits = np.bitwise_count(shingles.folded(one, size) ^ shingles.folded(two, size)).sum()
    assert 0 < bits <= len(np.setxor1d(a, b))


@pytest.mark.parametrize("most_merged", [repeated_passages.MERGED_PLACES, 3, 1])
def test_repeated_passages_match_a_scan_of_all_strings(docs, most_merged):
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[k : k + 400] for _, t in texts for k in range(len(t) - 399))

    def kept(text):
        repeated = {p for k in range(len(text) - 399) if seen[text[k : k + 400]] > 1 for p in range(k, k + 400)}
        return bytes(b for p, b in enumerate(text) if p not in repeated)

    found = Counter((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeated_passages.remove_repeated_passages(docs, most_merged).collect())
    assert found == Counter((i, len(t), len(t) - len(kept(t)), kept(t)) for i, t in texts)


def test_common_passages_between_different_texts_are_cut_exactly(spark):
    notice = words(150, 4)
    texts = [f"{words(60 + k, 100 + k)} {notice[: 500 + 7 * k]} {words(40, 200 + k)}".encode() for k in range(30)]
    seen = Counter(t[k : k + 400] for t in texts for k in range(len(t) - 399))
    removed = [len({p for k in range(len(t) - 399) if seen[t[k : k + 400]] > 1 for p in range(k, k + 400)}) for t in texts]
    table = spark.createDataFrame([(k, t.decode()) for k, t in enumerate(texts)], "doc_id long, text string")
    for most_merged in (repeated_passages.MERGED_PLACES, 5):
        found = repeated_passages.remove_repeated_passages(table, most_merged)
        assert [r.n_removed for r in found.orderBy("doc_id").collect()] == removed


def test_only_the_first_of_equal_surroundings_is_looked_up_elsewhere():
    notice = words(300, 4)
    texts = [f"{words(20, 100 + k)} {notice} {words(20, 500 + k)}" for k in range(200)]
    keys = repeated_passages.anchors([notice.encode()])[4]
    columns = [pa.array(range(len(texts))), pa.array(texts), pa.array([keys.tolist()] * len(texts))]
    batch = pa.RecordBatch.from_arrays(columns, names=["row", "text", "keys"])
    found = pa.Table.from_batches(repeated_passages.surroundings(iter([batch]))).to_pylist()
    looked_up = sum(r["codes"] is not None for r in found)
    # Inside the notice all surroundings are equal; at its two ends they may differ from text to text.
    assert len(keys) - 2 <= looked_up <= len(keys) + 2 * len(texts)
    assert {r["row"] for r in found if r["codes"] is None} == set(range(len(texts)))
    assert len(found) < len(keys) * len(texts) / 2


def test_finding_anchors_takes_memory_for_a_few_texts_only():
    texts = pa.array([words(1000, k) for k in range(800)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), texts], names=["row", "text"])
    tracemalloc.start()
    try:
        found = sum(part.num_rows for part in repeated_passages.anchor_keys(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found > 10 * len(texts)
    assert peak < 50e6


def test_merged_runs_are_sorted_and_know_their_shared_prefixes():
    draw = random.Random(3)
    texts = [bytes(draw.choices(b"ab", k=draw.randrange(12))) for _ in range(200)]
    suffixes = [repeated_passages.Suffix(t, b"", 0, 0, k) for k, t in enumerate(texts)]
    runs = [repeated_passages.decoded(repeated_passages.front_coded(suffixes[k::7])) for k in range(7)]
    merged = list(repeated_passages.merged(runs))
    assert [s.text for _, s in merged] == sorted(texts)
    assert [n for n, _ in merged[1:]] == [len(os.path.commonprefix([a.text, b.text])) for (_, a), (_, b) in zip(merged, merged[1:])]


def test_largest_id_of_equal_texts_stays(docs, spark):
    found = {r.doc_id: r for r in exact_dedup.new_index(spark).add(docs).collect()}
    for doc_id, text in enumerate(TEXTS):
        same = [k for k, t in enumerate(TEXTS) if (t or "") == (text or "")]
        assert found[doc_id].keep_id == max(same) and found[doc_id].kept == (doc_id == max(same))
        assert found[doc_id].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_later_batches_keep_only_new_texts(docs, spark):
    index = exact_dedup.new_index(spark)
    first = exact_dedup.unique_documents(docs, index)
    assert first.columns == docs.columns
    assert sorted(r.text or "" for r in first.collect()) == sorted({*((t or "") for t in TEXTS), "no id"})
    more = spark.createDataFrame([(99, "one two"), (100, "brand new"), (101, "brand new")], "doc_id long, text string")
    assert [r.doc_id for r in exact_dedup.unique_documents(more, index).collect()] == [101]


def test_mix_meets_its_targets_and_repeats_at_most_three_times(spark):
    rows = [(k, words(k % 40, k), ["a", "b", "b", "b", "c", None][k % 6]) for k in range(3000)]
    found = source_mix.mix_decisions(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    total = {s: sum(r.size for r in found if r.source == s) for s in ("a", "b", "c", None)}
    target = {r.source: r.target for r in found}
    assert sum(target.values()) == pytest.approx(sum(total.values()))
    assert target["b"] / target["c"] == pytest.approx(2) and target[None] == pytest.approx(min(3 * total[None], target["b"] * 2.5))
    for source in total:
        assert abs(sum(r.size * r.copies for r in found if r.source == source) - target[source]) <= 40
    assert max(r.copies for r in found) <= 3


@pytest.mark.parametrize("seed", range(3))
def test_a_huge_document_does_not_move_its_source_from_its_target(spark, seed):
    # Sources b and c get less than they hold; in each, a few documents hold half of all words.
    rows = [(k, "w " * (4000 if k % 100 < 3 else 60 + k % 80), "abc"[k % 3]) for k in range(600)]
    found = source_mix.mix_decisions(spark.createDataFrame(rows, "doc_id long, text string, source string"), seed).collect()
    for source in "abc":
        taken = sum(r.size * r.copies for r in found if r.source == source)
        assert abs(taken - next(r.target for r in found if r.source == source)) <= 140


def test_packed_pieces_give_back_the_tokens(docs):
    definition = packing.read_tokenizer()
    tokenizer = Tokenizer.from_str(definition)
    pieces = packing.packed_pieces(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), definition, longest=64).collect()
    for doc_id, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(bytes(p.ids) for p in own) == ids
        assert all(p.length <= 64 and p.length & (p.length - 1) == 0 and p.ids_crc32 == zlib.crc32(p.ids) for p in own)
    assert len({p.sequence_id for p in pieces}) == len(pieces)


def test_an_encoder_forgets_words_that_do_not_come_again():
    encoder = packing.WordEncoder(packing.read_tokenizer())
    rare = ["".join(letters) for letters in itertools.product("abcdefghijklm", repeat=5)][:200_000]
    for at in range(0, len(rare), 5000):
        assert len(encoder.encode([" ".join(["common", *rare[at : at + 5000]])])) == 1
    assert "common" in encoder.recent
    assert len(encoder.recent) + len(encoder.older) < 120_000


def test_personal_data_and_the_terms_that_reveal_it(spark):
    text = "Mail a.b@example.org or +1 (555) 123-4567, card 4111 1111 1111 1111, host 10.0.0.300 and 10.0.0.3. zyx"  # made up
    common = [(k, f"plain words here {k % 7}") for k in range(100, 200)]
    docs = spark.createDataFrame([*((k, text) for k in range(6)), (6, None), *common], "doc_id long, text string")
    found = {r.doc_id: r for r in pii.find_personal_data(docs).collect()}
    values = {kind: [s.value for s in found[0][kind]] for kind in pii.KINDS}
    assert values == {"email": ["a.b@example.org"], "ip": ["10.0.0.3"], "card": ["4111 1111 1111 1111"], "phone": ["+1 (555) 123-4567"]}
    assert all(text[s.start : s.end] == s.value for kind in [*pii.KINDS, "term"] for s in found[0][kind])
    assert "zyx" in [s.value for s in found[0]["term"]] and not any(found[150][kind] for kind in [*pii.KINDS, "term"])


def test_revealing_terms_equal_a_plain_count(spark):
    draw = random.Random(8)
    # Made-up addresses and words; some texts occur twice, and each address in one text or in several.
    texts = [
        " ".join([f"w{int(draw.random() ** 3 * 300)}q" for _ in range(12)] + [f"a{draw.randrange(25)}@b.example" for _ in range(draw.randrange(3))])
        for _ in range(60)
    ]
    texts += texts[:15]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = {t: ({w for w in t.split() if "@" in w}, {x for x in re.split("[^a-z0-9]+", t) if x}) for t in set(texts)}
    entity_texts, term_texts, both = Counter(), Counter(), Counter()
    for entities, terms in held.values():
        entity_texts.update(entities)
        term_texts.update(terms)
        both.update((e, t) for e in entities for t in terms)

    def reveals(entity, term):
        information = math.log2(len(held) / entity_texts[entity])
        return math.log2(both[entity, term] * len(held) / term_texts[term] / entity_texts[entity]) >= 0.6 * information > 0

    found = {r.doc_id: {s.value for s in r.term} for r in pii.find_personal_data(docs, 0.6).collect()}
    want = {}
    for k, text in enumerate(texts):
        entities, terms = held[text]
        plain = {w for w in text.split() if "@" not in w}
        want[k] = {t for t in terms & plain if any(reveals(e, t) for e in entities)}
    assert found == want and sum(map(len, want.values())) > 20


def test_terms_reveal_personal_data_of_few_documents(spark):
    copied = "the red house of Brimsey at the harbour, phone +1 (555) 765-4321"  # made up, as are the texts below
    texts = [
        "Quillon wrote from q.v@example.org about the red boat",
        "ask quillon or q.v@example.org for the old house",
        *[copied] * 20,
        *(f"the old red boat or house for number {k}, ask about it" for k in range(200)),
        *(f"the harbour of town {k}" for k in range(3)),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    terms = {r.doc_id: {s.value for s in r.term} for r in pii.find_personal_data(docs).collect()}
    assert "Quillon" in terms[0] and "quillon" in terms[1] and "Brimsey" in terms[2]
    # Twenty copies weigh no more than one text, so three others with the word are enough.
    assert not {"the", "red", "old", "boat", "house", "harbour"} & (terms[0] | terms[1] | terms[2])
    assert not any(terms[k] for k in range(22, len(texts)))


def test_license_phrases_and_notices():
    scan = license_scan.scan_text("Released under the MIT License. See CC-BY-NC 4.0; Apache License, Version 2.0")
    assert [(d.start, d.label) for d in scan.phrases] == [(1, "mit"), (6, "cc-by-nc"), (11, "apache-2")]
    assert scan.words == 16 and {d.label for d in scan.notices} == {"mit", "cc-by-nc", "apache-2"}
    assert license_scan.scan_text("der Hund mit dem Ball").score == 0


def alternatives(pattern):
    """Texts that match a rule's pattern: every choice of words, optional parts both left out and kept."""
    texts = [""]
    for kind, value in pattern:
        name = str(kind)
        if name == "LITERAL":
            more = [chr(value)]
        elif name == "IN":
            more = [chr(value[0][1] if str(value[0][0]) == "LITERAL" else value[0][1][0])]
        elif name == "BRANCH":
            more = [t for branch in value[1] for t in alternatives(branch)]
        elif name == "SUBPATTERN":
            more = alternatives(value[3])
        elif name == "MAX_REPEAT":
            more = [""] * (value[0] == 0) + alternatives(value[2])
        else:
            assert name in ("ASSERT", "ASSERT_NOT")
            continue
        texts = [a + b for a in texts for b in more]
    return texts


def test_every_license_rule_finds_its_notices():
    for rule in license_rules.RULES:
        texts = alternatives(re._parser.parse(rule.pattern.pattern.decode()))
        assert all(rule.gate in t.split() for t in texts), rule
        assert all(license_scan.scan_text(t).notices for t in {min(texts, key=len), max(texts, key=len)}), rule


@pytest.mark.parametrize("notice, label", [
    ("Apache License v2.0", "apache-2"), ("Released under the GPL v2 license", "gpl-2"), ("GPL v3", "gpl-3"),
    ("Mozilla Public License v2.0", "mpl-2"), ("Eclipse Public License v2.0", "epl-2"), ("LGPL v3", "lgpl-3"),
    ("AGPL v3", "agpl-3"), ("licensed under LGPLv3", "lgpl-3"), ("FreeBSD license", "bsd-2-clause"),
    ("MIT No Attribution license", "mit-0"), ("Elastic License v2 license", "elastic-2"),
    ("machine-executable object code generated by a source language processor", "boost"),
    ("you may not use this file except in compliance with the License", "apache-2"),
])
def test_license_notices_in_common_wordings(notice, label):
    assert [d.label for d in license_scan.scan_text(notice).notices] == [label]


def test_languages_of_held_out_documents(spark):
    sounds = {"xx": ["ka", "lo", "mi", "ru"], "yy": ["sch", "pf", "ei", "ung"]}  # two invented languages
    draw = random.Random(5)

    def text(lang):
        return " ".join("".join(draw.choices(sounds[lang], k=draw.randrange(1, 5))) for _ in range(40))

    rows = [(k, text(("xx", "yy")[k % 2]), ("xx", "yy")[k % 2]) for k in range(400)] + [(900, None, "xx"), (901, "12 !", "yy"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.predict_languages(docs, language_id.learn_languages(docs)).collect()}
    assert [found[k] for k in (900, 901, 902)] == ["und"] * 3
    assert all(found[k] == ("xx", "yy")[k % 2] for k in range(400))


def test_every_label_and_character_is_learned(spark):
    # Invented languages: each of 300 has ten characters of its own, out of 3,000.
    def text(lang, seed):
        draw = random.Random(seed)
        own = [chr(0x4E00 + 10 * lang + k) for k in range(10)]
        return " ".join("".join(draw.choices(own, k=3)) for _ in range(12))

    rows = [(k, text(k % 300, k), f"l{k % 300}") for k in range(3000)]
    # One more with 1,000 characters, each in a few words only.
    wide = [chr(0xAC00 + k) for k in range(1000)]
    rows += [(3000 + k, " ".join(wide[(7 * k + j) % 1000] + wide[(7 * k + j + 1) % 1000] for j in range(100)), "wide") for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language_id.learn_languages(docs)
    assert len(models) == 301
    found = language_id.predict_languages(docs, models)
    assert found.where("lang_pred != lang").count() == 0


def test_phrases_are_longest_matches():
    draw = random.Random(6)
    text = "".join(draw.choices("abcd", k=60))
    words = ["".join(draw.choices("abcde", k=draw.randrange(12))) for _ in range(200)]

    def plain(word):
        count = 0
        while word:
            length = max((n for n in range(1, len(word) + 1) if word[:n] in text), default=1)
            word, count = word[length:], count + 1
        return count

    assert list(language_id.SuffixAutomaton.of(text).phrases(words)) == [plain(w) for w in words]


def test_word_costs_keep_numbers_instead_of_words():
    costs = language_id.WordCosts([language_id.SuffixAutomaton.of(" some words ")])
    texts = ["", " ", "12 -", *["some words, some more "] * 2, *["some words " * 5000] * 40]
    tracemalloc.start()
    try:
        totals = costs.of_texts(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert not totals[:3, -1].any() and (totals[3] == totals[4]).all() and totals[3, -1] == 17
    assert (costs.of_texts(texts[::-1])[::-1] == totals).all()
    assert peak < 20 * 400_000


def test_empty_tables_give_empty_results(nothing, spark):
    results = [
        shingle_join.similar_documents(nothing), repeated_passages.remove_repeated_passages(nothing),
        exact_dedup.new_index(spark).add(nothing), source_mix.mix_decisions(nothing), source_mix.mixed_documents(nothing),
        packing.packed_pieces(nothing, packing.read_tokenizer()), pii.find_personal_data(nothing),
        license_scan.scan_licenses(nothing), language_id.predict_languages(nothing, language_id.learn_languages(nothing)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_repeated_rows_and_extra_columns_survive(docs):
    for result in (source_mix.mixed_documents(docs), language_id.predict_languages(docs, language_id.learn_languages(docs)).select(*docs.columns)):
        assert result.columns == docs.columns and result.count() > 0
    assert license_scan.scan_licenses(docs).count() == pii.find_personal_data(docs).count() == docs.count()
    assert docs.agg(F.count("*")).first()[0] == len(TEXTS) + 2


def test_pipeline_stages_keep_clean_documents(docs, nothing, spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    whole = docs.filter("doc_id IS NOT NULL")
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["language", "exact copies", "near copies", "source mix", "packing"]
    with_letters = sorted(k for k, t in enumerate(TEXTS) if t and any(c.isalpha() for c in t))
    for labelled in (whole, whole.withColumn("lang", F.lit(None).cast("string"))):
        judged = stages["language"](spark, labelled, "")
        assert judged.columns == docs.columns and sorted({r.doc_id for r in judged.collect()}) == with_letters
    left = stages["near copies"](spark, stages["exact copies"](spark, judged, ""), "")
    components = {c for k, (_, c) in plain_components(TEXTS).items() if k in with_letters}
    assert left.columns == docs.columns and left.count() == len(components)
    packed_rows = stages["packing"](spark, stages["source mix"](spark, left, ""), "")
    assert packed_rows.count() > 0 and stages["packing"](spark, nothing, "").count() == 0


def test_what_the_shingle_join_moves_stays_short():
    one_set = np.unique(np.random.default_rng(5).integers(0, 2**63, 280, np.uint64))
    keys = shingle_join.part_keys(one_set)
    assert len(np.unique(keys)) == len(keys)
    assert 0 <= keys.min() and keys.max() < 2**48
    assert one_set.nbytes >= 16 * len(shingles.sketch(one_set, shingles.WIDE_BITS))
