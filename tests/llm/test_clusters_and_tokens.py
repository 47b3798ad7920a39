"""Clusters, token alignments and circulant signatures against plain versions of their rules, on made-up rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlens.llm import centroids, minhash, shingles, token_alignment


def plain_clusters(rows, count, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i is not None and v is not None and len(v) == 64 and all(x is not None and abs(x) <= 1 << 21 for x in v)]
    first = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in kept)[:count]
    centres = np.array([v for _, v in first])
    vectors = np.array([v for _, v in kept])
    for turn in range(rounds + 1):
        distances = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
        number = distances.argmin(axis=1)
        for k in set(number.tolist()) if turn < rounds else []:
            centres[k] = vectors[number == k].sum(axis=0) // (number == k).sum()
    least = distances.min(axis=1)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    return Counter((i, int(k), int(d), int(least[number == k].sum()), int(least.sum()), names[k]) for (i, _), k, d in zip(kept, number, least, strict=True))


@pytest.mark.parametrize("rows", [3, 400])
def test_clusters_match_plain_integers(spark, rows):
    values = np.random.default_rng(5).normal(size=(rows, 64)).round(3)
    values[: rows // 3] = values[0]  # a vector repeated many times
    table = [(k, v.tolist()) for k, v in enumerate(values)]
    table += [(1, [1e6] * 64), (1, [-0.001] * 64), (9001, None), (9002, []), (9003, [None] * 64), (9004, [float("nan")] * 64), (9005, [1e300] * 64), (None, [1.0] * 64), (9006, [1.0] * 63)]
    df = spark.createDataFrame([(i, v, "x") for i, v in table], "vec_id long, embedding array<double>, cluster string").repartition(3)
    found = centroids.clustered_vectors(df, "vec_id", "embedding").collect()
    assert Counter(map(tuple, found)) == plain_clusters(table, 16, 3)
    assert centroids.clustered_vectors(df.limit(0), "vec_id", "embedding").collect() == []


def test_popcounts_give_exact_dot_products():
    values = np.random.default_rng(6).integers(-500, 500, (20, 64))
    planes = centroids.bit_planes(values, 10)
    assert (centroids.dot_products(planes, planes) == values @ values.T).all()
    assert (centroids.squares(planes) == (values * values).sum(axis=1)).all()


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_BPE_FILE))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_FILE))
    spelling = {i: t for t, i in token_alignment.byte_vocabulary(first.to_str()).items()}

    def piece(i):
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    held, aligned = Counter(), []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        if not text or b"".join(map(piece, b)) != b" " + text.encode():
            aligned.append(None)
            continue
        groups, own, ends = [[[], []]], [0, 0], [len(a), len(b)]
        at = [0, 0]
        while at != ends:
            side = 0 if own[0] <= own[1] and at[0] < ends[0] else 1
            token = (a, b)[side][at[side]]
            groups[-1][side].append(token)
            own[side] += len(spelling[token] if side == 0 else piece(token))
            at[side] += 1
            if own[0] == own[1]:
                groups.append([[], []])
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        held.update(links.keys())
        aligned.append((len(a), len(b), groups[:-1], links))
    highest = {}
    for (x, _), n in held.items():
        highest[x] = max(n, highest.get(x, 0))
    for found in aligned:
        if found is None:
            yield (0, 0, 0, 0, 0, 0, "")
        else:
            n_a, n_b, groups, links = found
            text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
            best = sum(n for k, n in links.items() if held[k] == highest[k[0]])
            yield (n_a, n_b, len(groups), sum(links.values()), best, sum(n * held[k] for k, n in links.items()), hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT_PAIRS, 40, 0])
def test_alignments_match_a_walk_over_both_encodings(spark, frequent, monkeypatch):
    monkeypatch.setattr(token_alignment, "STEP_LINKS", 50)
    draw = random.Random(9)
    texts = ["Some plain words, twice.", "Some plain words, twice.", "", None, " ", "two  blanks\n\tand lines ", "<|endoftext|> </s> <0x41> <unk>", "ÀÉ漢字 ﬁ 🙂 ▁ x", "\x00\x01",
             "1234567890" * 30, "a" * 5000, " ".join("".join(draw.choices("etaoin", k=draw.randrange(1, 9))) for _ in range(3000))]  # made up; strings of special tokens are plain text here
    rows = [(k, t, 1) for k, t in enumerate([*texts, *texts[:1] * 5])] + [(0, texts[0], 1), (None, texts[0], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links int").repartition(3)
    tokenizers = token_alignment.read_tokenizers()
    found = token_alignment.token_alignments(docs, *tokenizers, frequent=frequent).collect()
    assert Counter(map(tuple, found)) == Counter((i, *w) for (i, _, _), w in zip(rows, plain_alignment([t for _, t, _ in rows]), strict=True))
    assert token_alignment.token_alignments(docs.limit(0), *tokenizers).count() == 0


def word_pairs(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + 2]) for k in range(max(1, len(found) - 1))} if found else set()


def test_circulant_signatures_find_the_components_of_a_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(shingles, "BLOCK_MEMBERS", 8)  # so that small groups span several blocks
    draw = random.Random(2)
    base = [f"w{draw.randrange(400)}" for _ in range(150)]
    edits = [" ".join(f"new{draw.randrange(10**6)}" if draw.random() < share else w for w in base) for share in [0.02] * 20 + [0.06] * 30 + [0.12] * 10]  # copies with few to many changed words
    texts = ["", None, " ", "one", "ONE", "one two", "one two three", "x" * 4000, *edits, edits[0], edits[0].upper()]
    docs = spark.createDataFrame([*((k, t, 7) for k, t in enumerate(texts)), (3, "one", 7), (None, "one", 7)], "doc_id long, text string, set int").repartition(3)
    sets, component = [word_pairs(t) for t in texts], list(range(len(texts)))
    for _ in range(6):
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    component[b] = min(component[a], component[b])
    found = minhash.near_duplicates(docs)
    assert {tuple(r) for r in found.filter("doc_id IS NOT NULL").collect()} == {(k, len(s), component[k], component[k] == k) for k, s in enumerate(sets)}
    assert found.count() == len(texts) + 2 and found.filter(F.col("doc_id").isNull()).first().kept
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_coordinates_agree_as_often_as_sets_are_similar():
    codes = shingles.mixed(np.arange(1, 1401, dtype=np.uint64))
    agreeing = np.mean([(minhash.signature(codes[k : k + 1000]) == minhash.signature(codes[k + 100 : k + 1100])).mean() for k in range(0, 300, 30)])
    assert abs(agreeing - 900 / 1100) < 0.05
