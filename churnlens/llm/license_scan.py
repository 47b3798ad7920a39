"""Finding licence notices with ordered signature rules.

A text is reduced to its lower-case words (ASCII letters and digits and everything beyond
ASCII). Hundreds of signatures are gated by one word each, so a text without that word
never meets the regular expression. Where detections overlap, one that lies within another
of the same or a higher priority is dropped. Reported phrases are never dropped.

A NULL text counts as empty: no words, no detections, score 0.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.license_rules import PHRASES, RULES
from churnlens.sources.tables import read_table

TEXTS_PER_STEP = 256

# Blanks for every ASCII character that is no letter or digit; A-Z become a-z.
WORDS_ONLY = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

# How sure a detection of each priority is.
CONFIDENCE = {5: 1.0, 4: 0.95, 3: 0.9, 2: 0.6}

RULES_BY_GATE = defaultdict(list)
for _rule in RULES:
    RULES_BY_GATE[_rule.gate.encode()].append(_rule)
GATES = frozenset(RULES_BY_GATE) | {gate.encode() for _, gate, _ in PHRASES}


class Detection(NamedTuple):
    start: int  # first word
    end: int  # behind the last word
    priority: int
    label: str


class Scan(NamedTuple):
    words: int
    phrases: list[Detection]  # every place of every phrase
    notices: list[Detection]  # what is left of the signatures' detections

    @property
    def score(self) -> float:
        return max([1.0] * bool(self.phrases) + [CONFIDENCE[d.priority] for d in self.notices], default=0.0)


def scan_text(text: str) -> Scan:
    """Licence phrases and notices of one text."""
    words = text.encode("utf-8", "surrogatepass").translate(WORDS_ONLY).split()
    gates = GATES.intersection(words)
    if not gates:
        return Scan(len(words), [], [])
    joined = b" " + b" ".join(words) + b" "
    phrases = []
    for label, gate, phrase in PHRASES:
        if gate.encode() in gates:
            wanted, at = f" {phrase} ".encode(), -1
            while (at := joined.find(wanted, at + 1)) >= 0:
                phrases.append((at + 1, at + len(wanted) - 1, 0, label))
    found = [(*m.span(), r.priority, r.label) for gate in gates for r in RULES_BY_GATE[gate] for m in r.pattern.finditer(joined)]
    return Scan(len(words), _in_words(joined, phrases), outermost(_in_words(joined, found)))


def _in_words(joined: bytes, spans: list[tuple[int, int, int, str]]) -> list[Detection]:
    """Spans of characters as spans of words, in order."""
    found, word, at = [], 0, 1
    for start, end, priority, label in sorted(spans):
        word += joined.count(b" ", at, start)
        at = start
        found.append(Detection(word, word + joined.count(b" ", start, end) + 1, priority, label))
    return found


def outermost(found: list[Detection]) -> list[Detection]:
    """Detections that lie within no other of the same or a higher priority; of equal ones the first label stays."""
    kept, reach = [], dict.fromkeys(CONFIDENCE, 0)
    for d in sorted(found, key=lambda d: (d.start, -d.end, -d.priority, d.label)):
        if all(reach[p] < d.end for p in reach if p >= d.priority):
            kept.append(d)
        reach[d.priority] = max(reach[d.priority], d.end)
    return kept


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, n_words and the detections of every document, as arrays of (start, end, priority, label)."""
    detection = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("priority", pa.int64()), ("label", pa.string())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_PER_STEP):
                part = batch.slice(at, TEXTS_PER_STEP)
                scans = [scan_text(t or "") for t in part.column("text").to_pylist()]
                columns = [
                    part.column("doc_id"),
                    pa.array([s.words for s in scans], pa.int64()),
                    pa.array([[d._asdict() for d in s.phrases] for s in scans], pa.list_(detection)),
                    pa.array([[d._asdict() for d in s.notices] for s in scans], pa.list_(detection)),
                    pa.array([s.score for s in scans], pa.float64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "phrases", "notices", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<start: long, end: long, priority: long, label: string>>"
    schema = f"doc_id {kind}, n_words long, phrases {spans}, notices {spans}, score double"
    return docs.select("doc_id", "text").mapInArrow(scanned, schema)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, where licence phrases stand, and the labels of phrases and notices."""
    scans = scan_licenses(read_table(spark, data_dir, "documents"))
    labels = F.array_union("phrases.label", "notices.label")
    return scans.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        "score",
    )
