"""Which tokens of one tokenizer stand for which tokens of another, and how usual that is.

Equal texts are tokenised once: the rows are gathered by their full text, each distinct text
is encoded by both tokenizers and aligned, and whatever is counted over the corpus weighs a
text by its number of copies. The measures are joined back to the documents by the digest of
their text.

Both encodings spell the same bytes, a blank followed by the text. The byte offsets where
tokens of both end cut them into groups, and every token of the one is linked with every token
of the other in its group. How many documents hold a pair of token ids linked tells how usual
the pair is. Counts of the most frequent pairs, a bounded number of them, reach all tasks; rarer
pairs, whatever their number, are joined by a shuffle, in which no pair can be frequent.

A text that is NULL or empty, or that the second tokenizer doesn't spell back (it may drop
or replace characters), has no tokens: its numbers are 0 and its digest of groups is ''. Special
tokens within texts are plain text. Rows that repeat a doc_id are judged one by one.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import written
from churnlens.sources.tables import read_table

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

# How byte-level tokenizers part a text before merging bytes.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes that such a tokenizer's vocabulary writes as the character of the same number; the others are written, in order, as the characters from 256.
PLAIN_BYTES = {*range(33, 127), *range(161, 173), *range(174, 256)}

# Characters aligned at once, and links listed at once.
STEP_CHARACTERS = 1 << 19
STEP_LINKS = 1 << 21
# Pairs of token ids whose counts are sent to all tasks.
FREQUENT_PAIRS = 1 << 19

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    others = [b for b in range(256) if b not in PLAIN_BYTES]
    return {chr(b): b for b in PLAIN_BYTES} | {chr(256 + k): b for k, b in enumerate(others)}


def byte_vocabulary(tokenizer_json: str) -> dict[bytes, int]:
    """The bytes of each token of a byte-level tokenizer, without special tokens."""
    rules = json.loads(tokenizer_json)
    vocabulary, special = rules["model"]["vocab"], {t["content"] for t in rules["added_tokens"]}
    codes = byte_characters()
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in rules["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's ids don't follow the order of its merges")
    return {bytes(codes[c] for c in token): i for token, i in vocabulary.items() if token not in special}


class Aligner:
    """Encodes texts with a byte-level tokenizer (a) and a piece tokenizer (b) and aligns the tokens."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        vocabulary = byte_vocabulary(tokenizer_json)
        self.a = tiktoken.Encoding("bytes", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.size_b = self.b.get_piece_size()
        pieces = [self.b.id_to_piece(i) for i in range(self.size_b)]
        self.pieces = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.bytes_a = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.bytes_a[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self.bytes_b = np.array([len(p) for p in self.pieces])
        ids = range(max(len(self.bytes_a), self.size_b))
        self.width = np.array([len(str(i)) for i in ids])
        # Every id in decimal, with room for one character after it.
        self.digits = np.frombuffer("".join(str(i).ljust(self.width[-1] + 1) for i in ids).encode(), np.uint8).reshape(len(ids), -1)

    def encoded(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Each text's ids by a and by b; none where b doesn't spell the text."""
        a, b = [], []
        for text, ids in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            spelt = text != "" and b"".join([self.pieces[i] for i in ids]) == b" " + text.encode()
            a.append(self.a.encode_to_numpy(" " + text).astype(np.int64) if spelt else np.zeros(0, np.int64))
            b.append(np.array(ids if spelt else [], np.int64))
        return a, b

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """One row per text: its counts, the digest of its groups, its distinct links (a * size_b + b) and how often each occurs."""
        own_a, own_b = self.encoded(texts)
        texts_a, texts_b = (np.repeat(np.arange(len(texts)), [len(x) for x in own]) for own in (own_a, own_b))
        a, b = np.concatenate(own_a), np.concatenate(own_b)
        ends_a, ends_b = np.cumsum(self.bytes_a[a]), np.cumsum(self.bytes_b[b])
        closes_a, closes_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        groups = int(closes_a.sum())
        in_a, in_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
        text_of_group = texts_a[closes_a]

        def by_text(of: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(of, values, len(texts)).astype(np.int64)

        counts = [by_text(texts_a), by_text(texts_b), by_text(text_of_group), by_text(text_of_group, in_a * in_b)]
        digests = self._digests(a, b, closes_a, closes_b, group_a, group_b, in_a, in_b, counts[0] + counts[1])
        links, times = self._links(texts_a, a, b, group_a, in_b)
        text_of_link, links = np.divmod(links, len(self.bytes_a) * self.size_b)
        cuts = np.searchsorted(text_of_link, np.arange(len(texts) + 1)).astype(np.int32)
        return {
            **dict(zip(COUNTS, map(pa.array, counts), strict=True)),
            "groups_sha256": pa.array(digests),
            "links": pa.ListArray.from_arrays(cuts, links),
            "times": pa.ListArray.from_arrays(cuts, times),
        }

    def _digests(self, a, b, closes_a, closes_b, group_a, group_b, in_a, in_b, tokens) -> list[str]:
        """The digest of each text's groups, written as a1,a2|b1;a3|b2,b3."""
        place_a = np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]
        place_b = np.arange(len(b)) + np.cumsum(in_a)[group_b]
        ids, after = np.zeros(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.uint8)
        ids[place_a], ids[place_b] = a, b
        after[place_a], after[place_b] = np.where(closes_a, ord("|"), ord(",")), np.where(closes_b, ord(";"), ord(","))
        written_ids, width = self.digits[ids], self.width[ids]
        written_ids[np.arange(len(ids)), width] = after
        text = written_ids[np.arange(written_ids.shape[1]) <= width[:, None]].tobytes()
        ends = np.concatenate([[0], np.cumsum(width + 1)])[np.concatenate([[0], np.cumsum(tokens)])].tolist()
        return [hashlib.sha256(text[start : end - 1]).hexdigest() if end > start else "" for start, end in zip(ends, ends[1:], strict=False)]

    def _links(self, texts_a, a, b, group_a, in_b) -> tuple[np.ndarray, np.ndarray]:
        """The distinct links of each text, with the text's number before them, and how often each occurs.

        The tokens of a are taken in slices, so that a large group doesn't list all its links at once.
        """
        partners, first = in_b[group_a], (np.cumsum(in_b) - in_b)[group_a]
        codes = (texts_a * len(self.bytes_a) + a) * self.size_b
        slices = np.cumsum(partners) // STEP_LINKS
        cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(a)]
        found = []
        for start, end in zip(cuts, cuts[1:], strict=False):
            many = partners[start:end]
            place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            found.append(np.unique(np.repeat(codes[start:end], many) + b[np.repeat(first[start:end], many) + place], return_counts=True))
        if len(found) == 1:
            return found[0]
        links, places = np.unique(np.concatenate([x for x, _ in found]), return_inverse=True)
        return links, np.bincount(places, np.concatenate([n for _, n in found]), len(links)).astype(np.int64)


@cache
def aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """One aligner for all tasks of a Python worker."""
    return Aligner(tokenizer_json, piece_model)


def aligned_texts(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Per distinct text: its digest, its copies, and what Aligner.align returns."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(tokenizer_json, piece_model)
        for batch in batches:
            step = np.cumsum(batch.column("size").to_numpy()) // STEP_CHARACTERS
            cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:], strict=False):
                part = batch.slice(start, end - start)
                found = own.align(part.column("text").to_pylist())
                yield pa.RecordBatch.from_pydict({"digest": part.column("digest"), "copies": part.column("copies"), **found})

    texts = docs.filter("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    sized = texts.select(text_digest().alias("digest"), "copies", F.length("text").cast("long").alias("size"), "text")
    numbers = ", ".join(f"{c} long" for c in COUNTS)
    return sized.mapInArrow(rows, f"digest binary, copies long, {numbers}, groups_sha256 string, links array<long>, times array<long>")


def text_digest() -> F.Column:
    return F.unhex(F.sha2("text", 256))


def rated_links(texts: DataFrame, size_b: int) -> DataFrame:
    """Per pair of linked ids: link, documents that hold it, and whether no other pair of its first id is held by more."""
    held = written(texts.select(F.explode("links").alias("link"), "copies").groupBy("link").agg(F.sum("copies").alias("documents")), "links")
    first_id = F.floor(F.col("link") / size_b)
    # One row for each id of the first vocabulary.
    highest = held.groupBy(first_id.alias("a")).agg(F.max("documents").alias("highest"))
    return held.join(F.broadcast(highest), first_id == F.col("a")).select("link", "documents", (F.col("documents") == F.col("highest")).cast("long").alias("best"))


def least_frequent(rated: DataFrame, most: int) -> int:
    """The smallest power of two such that at most `most` pairs are held by that many documents."""
    levels = rated.groupBy(F.length(F.bin("documents")).alias("level")).count().orderBy(F.desc("level")).collect()
    least, pairs = 1 << 62, 0
    for level, count in levels:
        pairs += count
        if pairs > most:
            break
        least = 1 << (level - 1)
    return least


def token_alignments(docs: DataFrame, tokenizer_json: str, piece_model: bytes, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Per row of docs (doc_id, text): doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256."""
    size_b = sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()
    texts = written(aligned_texts(docs, tokenizer_json, piece_model), "aligned_texts")
    rated = written(rated_links(texts, size_b), "rated_links")
    least = least_frequent(rated, frequent)
    links = texts.select("digest", F.inline(F.arrays_zip(F.col("links").alias("link"), F.col("times").alias("times"))))
    common = F.broadcast(rated.filter(F.col("documents") >= least))
    measured = [links.join(common, "link")]
    rare = rated.filter(F.col("documents") < least)
    if rare.take(1):
        measured.append(links.join(common.select("link"), "link", "left_anti").join(rare, "link"))
    sums = [x.groupBy("digest").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")) for x in measured]
    both = sums[0] if len(sums) == 1 else sums[0].union(sums[1]).groupBy("digest").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    by_text = written(texts.select("digest", *COUNTS, "groups_sha256").join(both, "digest"), "measured_texts")
    numbers = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in [*COUNTS, "n_best", "count_sum"]]
    known = docs.select("doc_id", text_digest().alias("digest"))
    return known.join(by_text, "digest", "left").select("doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """The two tokenizers' definitions, by default from the folder in TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_BPE_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
        return a.read(), b.read()


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with measures of how its tokens by two tokenizers match."""
    return token_alignments(read_table(spark, data_dir, "documents"), *read_tokenizers())
