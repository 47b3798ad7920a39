"""Packing token sequences without padding and without mixing documents.

A document's tokens, closed by an end token, are cut into pieces whose lengths are powers
of two: as many whole sequences as fit, then one piece per set bit of the rest. Every piece
is a sequence of its own, so no sequence crosses documents, and batches are made of
sequences of equal length (`length` is the bucket), so none is padded.

A NULL text counts as empty and gives the end token alone. Rows that repeat a doc_id are
packed one by one.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlens.llm.token_alignment import byte_characters
from churnlens.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# How the tokenizer's vocabulary marks tokens that end a word.
WORD_END = "</w>"
# Letters of western European languages, at most with a closing mark.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([,.]?)").fullmatch

# Words each Python worker remembers the ids of; about twice as many at most, in two generations.
# They stay in memory while the worker does other work, and rarer words seldom come again.
REMEMBERED_WORDS = 50_000
WORDS_PER_CALL = 200
TEXTS_PER_STEP = 256


class WordEncoder:
    """Encodes texts by their words, each distinct word once.

    The tokenizer drops white space, ignores case, and never joins letters with anything
    else, so a text's ids are those of its words in order, and a word's are those of its
    letters followed by those of a closing comma or full stop.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary, codes = json.loads(tokenizer_json)["model"]["vocab"], byte_characters()
        self.closes_word = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        self.closes_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        # The same merges for words that need no normalisation but lower case; a NUL stands for the end of a word.
        inner = {bytes(codes[c] for c in t): i for t, i in vocabulary.items() if not t.endswith(WORD_END) and codes.keys() >= set(t)}
        final = {bytes(codes[c] for c in t.removesuffix(WORD_END)) + b"\0": i for t, i in vocabulary.items() if t.endswith(WORD_END)}
        self.plain = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=inner | final, special_tokens={})
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self.recent) > REMEMBERED_WORDS:
            self.older, self.recent = self.recent, {}
        split = [t.replace("\n", " ").split(" ") for t in texts]
        unknown = set().union(*split).difference(self.recent)
        again = [w for w in unknown if w in self.older]
        self.recent.update((w, self.older[w]) for w in again)
        self._learn(unknown.difference(again))
        known = self.recent.__getitem__
        return [b"".join(map(known, words)) for words in split]

    def _learn(self, words: set[str]) -> None:
        plain = [m for m in map(PLAIN_WORD, words) if m]
        if plain:
            ids = self.plain.encode_to_numpy("".join([f"{m[1]}\0{m[2]}\0" if m[2] else f"{m[1]}\0" for m in plain]).lower()).astype("<u4")
            ends = np.cumsum([2 if m[2] else 1 for m in plain]) - 1
            self._remember([m[0] for m in plain], ids, np.flatnonzero(self.closes_word[ids])[ends] + 1)
        other = list(words.difference(m[0] for m in plain))
        for i in range(0, len(other), WORDS_PER_CALL):
            group = other[i : i + WORDS_PER_CALL]
            encoding = self.tokenizer.encode(" ".join(group), add_special_tokens=False)
            starts = np.array([a for a, _ in encoding.offsets], np.int64)
            cuts = np.searchsorted(starts, np.cumsum([len(w) + 1 for w in group]))
            self._remember(group, np.array(encoding.ids, "<u4"), cuts)

    def _remember(self, words: list[str], ids: np.ndarray, cuts: np.ndarray) -> None:
        data, at = ids.tobytes(), 0
        for word, cut in zip(words, (4 * cuts).tolist(), strict=True):
            self.recent[word] = data[at:cut]
            at = cut


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, which also share the words it remembers."""
    return WordEncoder(tokenizer_json)


def piece_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """The power-of-two lengths that tokens are cut into, longest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def packed_pieces(docs: DataFrame, tokenizer_json: str, with_ids: bool = True, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset and, if asked for, ids.

    longest is a power of two. sequence_id is unique; offset is 0 as each piece is a whole sequence.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        end = np.array([END_TOKEN], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_PER_STEP):
                part = batch.slice(at, TEXTS_PER_STEP)
                row, starts, lengths, crcs, totals, kept = [], [], [], [], [], []
                for k, ids in enumerate(encoder.encode(part.column("text").to_pylist())):
                    ids += end
                    start, tokens = 0, len(ids) // 4
                    for length in piece_lengths(tokens, longest):
                        piece = ids[4 * start : 4 * (start + length)]
                        row.append(k)
                        starts.append(start)
                        lengths.append(length)
                        crcs.append(zlib.crc32(piece))
                        totals.append(tokens)
                        kept.append(piece if with_ids else None)
                        start += length
                numbers = [pa.array(x, pa.int64()) for x in (starts, lengths, crcs, totals)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row, pa.int64())), *numbers, pa.array(kept, pa.binary())],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"],
                )

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
    found = texts.mapInArrow(pieces, schema).withColumn("sequence_id", F.monotonically_increasing_id())
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset")]
    return found.select(*columns, *(["ids"] if with_ids else []))


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer's definition (a file of under 10 MB), by default from the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into whole sequences of power-of-two length."""
    return packed_pieces(read_table(spark, data_dir, "documents"), read_tokenizer(), with_ids=False)
