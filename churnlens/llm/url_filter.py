"""Allow and block lists of URL globs, matched all at once by a bit-parallel automaton.

A rule is `host/path`: it fits its host and every subdomain when the URL's path starts
with the rule's path. `*` stands for any run of characters, `?` for one byte, and a final
`$` ties the rule to the end of the path. All rules are packed into 64-bit words, one bit
per character; one Shift-And step per URL byte advances every rule on every URL of a batch.
A `*` is a bit that keeps itself alive. Of the rules that fit, the longest decides.

The URL's host is what follows the first `://` up to `/`, `?`, `#` or the end, A-Z in
lower case; the path follows up to `?`, `#` or the end. A NULL URL, or one without `://`,
has an empty host and path; it fits no rule with a literal host and is blocked, because
there is nothing to fetch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import ascii_lower
from churnlens.sources.tables import read_table

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

# The curated list: language sections and domains, decided before any general glob.
SECTION_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# Pages that hold no prose worth training on, whatever the site.
GENERAL_RULES = {
    "spam*/": "block", "*casino*/": "block", "*porn*/": "block", "ads.*/": "block", "adserver.*/": "block",
    "*/login": "block", "*/signup": "block", "*/register": "block", "*/cart": "block", "*/checkout": "block",
    "*/wp-admin/": "block", "*/cgi-bin/": "block", "*/search": "block", "*/tag/": "block",
    "*/*.jpg$": "block", "*/*.jpeg$": "block", "*/*.png$": "block", "*/*.gif$": "block", "*/*.css$": "block",
    "*/*.js$": "block", "*/*.zip$": "block", "*/*.exe$": "block", "*/*.mp4$": "block", "*/*.pdf$": "block",
    "*/robots.txt$": "allow",
}

# Bytes that UTF-8 never uses mark the end of the host and of the path.
HOST_END, PATH_END = 0xFF, 0xFE

URLS_PER_STEP = 4096


class Automaton(NamedTuple):
    """Shift-And masks over 64-bit words: one row per byte value, one column per word."""

    accepts: np.ndarray  # bits whose character matches the byte
    starts: np.ndarray  # first bit of each rule
    loops: np.ndarray  # bits followed by `*`
    finals: list[tuple[int, int]]  # word and bit of each rule's last character


def compile_rules(rules: list[str]) -> Automaton:
    """Masks for rules of the form host/path, laid end to end."""
    symbols: list[tuple[str | int, bool, bool]] = []  # character, first of its rule, followed by *
    ends = []
    for rule in rules:
        host, _, path = rule.partition("/")
        tail = [PATH_END] if path.endswith("$") else []
        text = [ord("."), *_bytes(host), HOST_END, *_bytes("/" + path.removesuffix("$")), *tail]
        first = True
        for symbol in text:
            if symbol == "*":
                symbols[-1] = (*symbols[-1][:2], True)
            else:
                symbols.append((symbol, first, False))
                first = False
        ends.append(len(symbols) - 1)
    words = len(symbols) // 64 + 1
    accepts = np.zeros((256, words), np.uint64)
    starts, loops = np.zeros(words, np.uint64), np.zeros(words, np.uint64)
    for i, (symbol, first, loop) in enumerate(symbols):
        bit = np.uint64(1 << i % 64)
        matched = slice(0, PATH_END) if symbol == "?" else symbol
        accepts[matched, i // 64] |= bit
        starts[i // 64] |= bit * np.uint64(first)
        loops[i // 64] |= bit * np.uint64(loop)
    return Automaton(accepts, starts, loops, [(e // 64, e % 64) for e in ends])


def _bytes(glob: str) -> list[str | int]:
    return [x for c in glob for x in ([c] if c in "*?" else c.encode())]


def fitting_rules(hosts: list[str], paths: list[str], rules: Automaton) -> np.ndarray:
    """A row per URL and a column per rule: whether the rule fits."""
    ends = bytes([HOST_END]), bytes([PATH_END])
    urls = [b"." + h.encode() + ends[0] + p.encode() + ends[1] for h, p in zip(hosts, paths, strict=True)]
    fits = np.zeros((len(urls), len(rules.finals)), bool)
    lengths = np.array([len(u) for u in urls])
    longest_first = np.argsort(-lengths, kind="stable")
    one, top = np.uint64(1), np.uint64(63)
    for at in range(0, len(urls), URLS_PER_STEP):
        group = longest_first[at : at + URLS_PER_STEP]
        text = np.frombuffer(b"".join(urls[i] for i in group), np.uint8)
        offsets = np.concatenate([[0], np.cumsum(lengths[group])[:-1]])
        state = np.zeros((len(group), len(rules.starts)), np.uint64)
        seen = np.zeros_like(state)
        active = len(group)
        for step in range(lengths[group[0]]):
            while lengths[group[active - 1]] <= step:
                active -= 1
            now = state[:active]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            state[:active] = ((moved | rules.starts) & rules.accepts[text[offsets[:active] + step]]) | (now & rules.loops)
            seen[:active] |= state[:active]
        for k, (word, bit) in enumerate(rules.finals):
            fits[group, k] = (seen[:, word] >> np.uint64(bit)) & one
    return fits


def judge_urls(pages: DataFrame, rule_sets: list[dict[str, str]], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """The id, host, path, deciding rule, its set (0 for the first) and verdict of every URL.

    Rule sets are asked in order; within a set the longest fitting rule decides, ties going
    to the first in text order. Without any fitting rule a URL is allowed.
    """
    rules = [(r, k, verdict) for k, s in enumerate(rule_sets) for r, verdict in sorted(s.items(), key=lambda x: (-len(x[0]), x[0]))]
    automaton = compile_rules([r for r, _, _ in rules])
    names = np.array([r for r, _, _ in rules] + [None], object)
    sets = np.array([k for _, k, _ in rules] + [None], object)
    verdicts = np.array([v for _, _, v in rules] + ["allow"], object)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts = batch.column("host").to_pylist()
            fits = fitting_rules(hosts, batch.column("path").to_pylist(), automaton)
            best = np.where(fits.any(axis=1), fits.argmax(axis=1), len(rules))
            verdict = np.where(np.array(hosts, object) == "", "block", verdicts[best])
            found = [pa.array(names[best], pa.string()), pa.array(sets[best], pa.int32()), pa.array(verdict, pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, "rule", "rule_set", "verdict"])

    url = F.coalesce(F.col(url_column), F.lit(""))
    addresses = pages.select(
        F.col(id_column).alias("page_id"),
        ascii_lower(F.regexp_extract(url, ADDRESS, 1)).alias("host"),
        F.regexp_extract(url, ADDRESS, 2).alias("path"),
    )
    schema = addresses.schema.simpleString()[7:-1] + ",rule:string,rule_set:int,verdict:string"
    return addresses.mapInArrow(judged, schema)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, curated rule and verdict; `pattern` is the general glob that decided otherwise."""
    judged = judge_urls(read_table(spark, data_dir, "pages"), [SECTION_RULES, GENERAL_RULES])
    return judged.select(
        "page_id", "host", "path",
        F.when(F.col("rule_set") == 0, F.col("rule")).alias("rule"),
        "verdict",
        F.when(F.col("rule_set") == 1, F.col("rule")).alias("pattern"),
    )
