"""Language identification by cross-parsing entropy.

For every labelled language a suffix automaton of sample text finds, from any point of a
word, the longest stretch that also occurs in the sample. A word is parsed into such
stretches; each costs the bits of a pointer into the sample. The language that describes a
document in the fewest bits wins. Stretches end at word ends, so the bits of a word never
depend on its neighbours and each distinct word is parsed once per task.

The model is fitted on a bounded sample: at most SAMPLE_DOCUMENTS documents per language,
their first SAMPLE_CHARS characters, and MODEL_CHARS characters of distinct words. Every label
and every character of the sample is learned. Held-out documents (crc32 of the doc_id, modulo 4,
is 2) and rows without doc_id, text or label are never learned from. Predictions read whole
texts. A text that is NULL or has no letter is `und` with score 0.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.sources.tables import read_table
from churnlens.workspace import broadcast_if_small

SAMPLE_DOCUMENTS = 200
SAMPLE_CHARS = 4000
MODEL_CHARS = 30_000
CODE_POINTS = 0x110000

UNDETERMINED = "und"

# Words a task remembers, and their costs in all languages together.
REMEMBERED_WORDS = 250_000
REMEMBERED_COSTS = 8_000_000
TEXTS_PER_STEP = 256

# Rows kept back to measure accuracy on.
HELD_OUT = "coalesce(crc32(cast(doc_id AS string)) % 4 = 2, false)"


class SuffixAutomaton:
    """Recognises every substring of a text.

    steps holds each step as state * CODE_POINTS + character, sorted, and targets the state it
    leads to. State 0 is the start; no step leads there.
    """

    def __init__(self, steps: np.ndarray, targets: np.ndarray, bits: float):
        self.steps, self.targets, self.bits = steps, targets, bits

    @classmethod
    def of(cls, text: str) -> SuffixAutomaton:
        moves, links, lengths, last = [{}], [-1], [0], 0
        for char in map(ord, text):
            new = len(moves)
            moves.append({})
            lengths.append(lengths[last] + 1)
            links.append(0)
            at = last
            while at != -1 and char not in moves[at]:
                moves[at][char] = new
                at = links[at]
            if at != -1:
                target = moves[at][char]
                if lengths[at] + 1 == lengths[target]:
                    links[new] = target
                else:
                    copy = len(moves)
                    moves.append(dict(moves[target]))
                    lengths.append(lengths[at] + 1)
                    links.append(links[target])
                    while at != -1 and moves[at].get(char) == target:
                        moves[at][char] = copy
                        at = links[at]
                    links[target] = links[new] = copy
            last = new
        found = sorted((state * CODE_POINTS + char, target) for state, steps in enumerate(moves) for char, target in steps.items())
        steps, targets = np.array(found, np.int64).reshape(-1, 2).T
        return cls(steps.copy(), targets.astype(np.int32), math.log2(len(text) + 2))

    def step(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The states that characters lead to; 0 where there is no such step."""
        wanted = states * np.int64(CODE_POINTS) + chars
        at = np.minimum(np.searchsorted(self.steps, wanted), len(self.steps) - 1)
        return np.where(self.steps[at] == wanted, self.targets[at], 0)

    def phrases(self, words: list[str]) -> np.ndarray:
        """How many longest matches each word falls into; a character the sample lacks is one of its own."""
        lengths = np.array([len(w) for w in words], np.int64)
        longest_first = np.argsort(-lengths, kind="stable")
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        starts, lengths = (np.cumsum(lengths) - lengths)[longest_first], lengths[longest_first]
        state, count = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        for at in range(lengths[0] if len(words) else 0):
            active = np.searchsorted(-lengths, -at)
            char, now = chars[starts[:active] + at], state[:active]
            following = self.step(now, char)
            broken = np.flatnonzero((following == 0) & (now != 0))
            count[:active] += (following == 0) | (now == 0)
            following[broken] = self.step(np.zeros(len(broken), np.int64), char[broken])
            state[:active] = following
        found = np.empty_like(count)
        found[longest_first] = count
        return found


def learn_languages(docs: DataFrame) -> dict[str, SuffixAutomaton]:
    """An automaton per language from a bounded sample of the labelled, not held-out rows of docs.

    The automata are built in Spark tasks, one per language; about a megabyte of each reaches the driver.
    """
    usable = docs.filter(~F.expr(HELD_OUT) & F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    in_order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        usable.select("lang", "doc_id")
        .withColumn("_rank", F.row_number().over(in_order))
        .filter(F.col("_rank") <= SAMPLE_DOCUMENTS)
        .select("lang", "doc_id")
        .distinct()
    )
    sample = usable.join(broadcast_if_small(chosen), ["lang", "doc_id"]).select("lang", "doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text"))

    def built(rows: pd.DataFrame) -> pd.DataFrame:
        words: dict[str, None] = {}
        for text in rows.sort_values(["doc_id", "text"])["text"]:
            words.update(dict.fromkeys(letters(text).lower().split()))
        if not words:
            return pd.DataFrame({"lang": [], "steps": [], "targets": [], "bits": []})
        model = SuffixAutomaton.of((" " + " ".join(words))[:MODEL_CHARS] + " ")
        return pd.DataFrame({"lang": rows["lang"].iloc[:1], "steps": [model.steps.tobytes()], "targets": [model.targets.tobytes()], "bits": [model.bits]})

    models = sample.groupBy("lang").applyInPandas(built, "lang string, steps binary, targets binary, bits double")
    return {m.lang: SuffixAutomaton(np.frombuffer(m.steps, np.int64), np.frombuffer(m.targets, np.int32), m.bits) for m in models.collect()}


def letters(text: str) -> str:
    """text with everything but letters replaced by blanks."""
    return text if text.isalpha() else "".join([c if c.isalpha() else " " for c in text])


class WordCosts:
    """Bits of each word in each language, remembered while they fit."""

    def __init__(self, models: list[SuffixAutomaton]):
        self.models = models
        self._forget()

    def _forget(self) -> None:
        # A word that is looked up for the first time gets the next row of costs.
        self.index: defaultdict[str, int] = defaultdict(itertools.count().__next__)
        # Per word: bits in each language, then its number of letters.
        self.costs = np.zeros((1024, len(self.models) + 1))

    def of_texts(self, texts: list[str]) -> np.ndarray:
        """A row per text: bits in each language, then the number of letters."""
        if len(self.index) > min(REMEMBERED_WORDS, REMEMBERED_COSTS // self.costs.shape[1]):
            self._forget()
        known, row = len(self.index), self.index.__getitem__
        of_words = [np.fromiter(map(row, words), np.int64, len(words)) for words in map(str.split, texts)]
        new = list(itertools.islice(self.index, known, None))
        while len(self.costs) < len(self.index):
            self.costs = np.concatenate([self.costs, np.zeros_like(self.costs)])
        plain = [letters(w).lower().strip() for w in new]
        padded = [f" {' '.join(w.split())} " if w else "" for w in plain]
        rows = slice(known, len(self.index))
        for k, model in enumerate(self.models):
            self.costs[rows, k] = model.phrases(padded) * model.bits
        self.costs[rows, -1] = [len(w) for w in plain]
        totals = np.zeros((len(texts), self.costs.shape[1]))
        for k, found in enumerate(of_words):
            totals[k] = self.costs[found].sum(axis=0)
        return totals


def predict_languages(docs: DataFrame, models: dict[str, SuffixAutomaton], keep: list[str] | None = None) -> DataFrame:
    """docs' columns `keep` (all by default) with lang_pred and score.

    score is the share of bits that the winner saves against the runner-up. Only the texts are
    sent to Python.
    """
    names = sorted(models)

    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = WordCosts([models[n] for n in names])
        for batch in batches:
            found = []
            for at in range(0, len(batch), TEXTS_PER_STEP):
                totals = words.of_texts([t or "" for t in batch.iloc[at : at + TEXTS_PER_STEP]])
                bits = np.column_stack([totals[:, :-1], np.full(len(totals), np.inf)])
                order = np.argsort(bits, axis=1, kind="stable")
                best, second = (np.take_along_axis(bits, order[:, k : k + 1], axis=1)[:, 0] for k in (0, 1 if names else 0))
                decided = (totals[:, -1] > 0) & np.isfinite(best)
                score = np.where(decided, 1 - np.divide(best, second, out=np.zeros_like(best), where=decided), 0.0)
                lang = np.where(decided, np.array([*names, UNDETERMINED], object)[order[:, 0]], UNDETERMINED)
                found.append(pd.DataFrame({"lang_pred": lang, "score": score}))
            yield pd.concat(found) if found else pd.DataFrame({"lang_pred": [], "score": []})

    # Marked so that filters on the result don't judge the texts again.
    judge = F.pandas_udf(judged, "lang_pred string, score double").asNondeterministic()
    keep = docs.columns if keep is None else keep
    return docs.select(*keep, judge("text").alias("_judged")).select(*keep, "_judged.lang_pred", "_judged.score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, and whether the document was held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    flagged = docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "text")
    return predict_languages(flagged, learn_languages(docs), ["doc_id", "held_out"])
