"""Removing passages that occur more than once, by a distributed merge sort of suffixes.

A byte is removed when it lies in a string of PASSAGE_BYTES bytes that also starts anywhere
else in the table, in the same document or another. Every such string holds an anchor: of
its stretches of ANCHOR_BYTES bytes, the one with the smallest hash. Equal strings have
their anchor in the same place, so it is enough to sort the suffixes that start at anchors.

1. Anchors whose stretch occurs once in the table are dropped.
2. Each task sorts the suffixes at its remaining anchors and sends them front-coded: the
   length of the prefix shared with the suffix before, and the rest.
3. A loser tree merges the runs. It knows how long a prefix each suffix shares with the last
   one written and never compares those bytes again. Suffixes that share a whole stretch
   come out side by side.
4. Among those, strings found at two places are repeats.

An anchor that occurs very often, like a notice printed on a third of all pages, would put
all its suffixes side by side in one task. Its strings are counted by their codes instead:
places whose surroundings are equal as far as the anchor's strings reach are counted together,
and only distinct surroundings are taken apart into strings. Surroundings that a task meets again
are repeats at once; only the first of them are looked up among those of other tasks.

Of equal texts only one takes part in all this: every string of theirs is a repeat.

Texts are compared as UTF-8 bytes; NULL counts as empty. Strings never cross documents and
are judged on the input. Every row counts as a document, also when rows repeat a doc_id or
lack one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import written
from churnlens.llm.shingles import BASE, BYTE_CODES, mixed, powers
from churnlens.sources.tables import read_table
from churnlens.workspace import broadcast_if_small

PASSAGE_BYTES = 400
ANCHOR_BYTES = 160

# Places of anchors that a task counts at a time.
COUNTED_ANCHORS = 100_000
# Suffixes in one sorted run of a task, and in one merge.
RUN_SUFFIXES = 50_000
MERGE_SUFFIXES = 20_000
# Places of one anchor that a merge compares; strings of more frequent anchors are counted.
MERGED_PLACES = 2_000
# Distinct surroundings of frequent anchors that a task remembers.
SEEN_SURROUNDINGS = 20_000
# Anchors of all documents that a table of them may have to be broadcast.
BROADCAST_ANCHORS = 4_000_000

# Text looked at in one go; its codes and places take about a hundred times as much memory.
STEP_BYTES = 1 << 18
PLACE_BITS = np.uint64(28)


class Anchor(NamedTuple):
    row: int  # position of the document among those given
    at: int  # byte where the anchor starts
    first: int  # first and last start of the strings that have this anchor
    last: int
    key: int  # code of the anchor's stretch


def string_codes(text: np.ndarray, length: int) -> np.ndarray:
    """The codes of all strings of `length` bytes in text."""
    size = 1 << len(text).bit_length()
    summed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[text] * powers(int(BASE), size)[: len(text)], dtype=np.uint64)])
    return mixed((summed[length:] - summed[:-length]) * powers(pow(int(BASE), -1, 2**64), size)[: len(text) - length + 1])


def anchors(texts: list[bytes], length: int = PASSAGE_BYTES, stretch: int = ANCHOR_BYTES) -> list[np.ndarray]:
    """Columns row, at, first, last and key of the anchors of all strings of `length` bytes."""
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"".join(texts), np.uint8)
    if len(text) < length:
        return [np.zeros(0, np.int64)] * 5
    codes = string_codes(text, stretch)
    # The smallest code of each window, its place in the low bits: ties go to the first.
    lowest = (codes >> PLACE_BITS << PLACE_BITS) | np.arange(len(codes), dtype=np.uint64)
    width, reach = length - stretch + 1, 1
    while 2 * reach <= width:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    starts = len(text) - length + 1
    lowest = np.minimum(lowest[:starts], lowest[width - reach : width - reach + starts])
    chosen = (lowest & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    row = np.searchsorted(ends, np.arange(starts), side="right")
    inside = np.arange(starts) + length <= ends[row]
    place = np.flatnonzero(inside)
    new = np.flatnonzero(np.diff(chosen[place], prepend=-1))
    at, first, last = chosen[place[new]], place[new], place[np.append(new[1:], len(place)) - 1] if len(place) else place
    row = row[first]
    before = (ends - sizes)[row]
    return [row, at - before, first - before, last - before, codes[at].view(np.int64)]


def text_steps(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their texts as bytes, of about STEP_BYTES each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = total = 0
        for k, size in enumerate(sizes):
            total += size
            if total >= STEP_BYTES or k == len(sizes) - 1:
                part = batch.slice(start, k + 1 - start)
                yield part, [t or b"" for t in part.column(column).cast(pa.large_binary()).to_pylist()]
                start, total = k + 1, 0


def anchor_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors with their number of places and the rows that hold them, counted for many texts at a time."""

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        row, key = np.concatenate(held, axis=1)
        order = np.lexsort((row, key))
        row, key = row[order], key[order]
        new_key = np.append(True, key[1:] != key[:-1])
        new_row = new_key | np.append(True, row[1:] != row[:-1])
        first = np.flatnonzero(new_key)
        offsets = np.append(np.cumsum(new_row)[first] - 1, new_row.sum())
        columns = [pa.array(key[first]), pa.array(np.diff(np.append(first, len(key)))), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(row[new_row]))]
        return pa.RecordBatch.from_arrays(columns, names=["key", "places", "rows"])

    held: list[np.ndarray] = []
    for part, texts in text_steps(batches):
        row, *_, key = anchors(texts)
        if len(row):
            held.append(np.stack([part.column("row").to_numpy()[row], key]))
        if sum(h.shape[1] for h in held) >= COUNTED_ANCHORS:
            yield counted(held)
            held = []
    if held:
        yield counted(held)


def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows' frequent anchors (`keys`): repeated stretches, and distinct surroundings with the codes of their strings.

    Surroundings that a task meets again are repeats, whatever other tasks find, and so are
    the first ones. Stretches come without codes; neighbouring ones are joined.
    """
    codes_type = pa.list_(pa.int64())
    seen: dict[tuple[int, int, int], tuple[int, int, int] | None] = {}
    for part, texts in text_steps(batches):
        found = np.stack(anchors(texts))
        wanted = np.unique(part.column("keys").flatten().to_numpy(zero_copy_only=False))
        k, _, first, last, _ = found[:, np.isin(found[4], wanted)]
        if not len(k):
            continue
        codes = string_codes(np.frombuffer(b"".join(texts), np.uint8), PASSAGE_BYTES).view(np.int64)
        before = np.cumsum([0, *map(len, texts)])[k]
        places = np.stack([part.column("row").to_numpy()[k], first, last + PASSAGE_BYTES])
        if len(seen) > SEEN_SURROUNDINGS:
            seen.clear()
        new = np.zeros(len(k), bool)
        met_again = []
        # The strings of one anchor overlap, so the first, the last and their number tell surroundings apart.
        wholes = zip(codes[before + first].tolist(), codes[before + last].tolist(), (last - first).tolist(), strict=True)
        for n, whole in enumerate(wholes):
            if whole not in seen:
                seen[whole] = tuple(places[:, n].tolist())
                new[n] = True
            elif seen[whole]:
                met_again.append(seen[whole])
                seen[whole] = None

        row, start, end = places[:, ~new]
        begins = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (start[1:] > end[:-1]))) if len(row) else row
        stretches = np.stack([row[begins], start[begins], end[np.append(begins[1:], len(row)) - 1] if len(row) else row])
        stretches = np.concatenate([stretches, np.array(met_again, np.int64).reshape(-1, 3).T], axis=1)
        yield pa.RecordBatch.from_arrays([*map(pa.array, stretches), pa.nulls(stretches.shape[1], codes_type)], names=["row", "start", "end", "codes"])
        listed = [codes[b + f : b + t + 1] for b, f, t in zip(before[new], first[new], last[new], strict=True)]
        yield pa.RecordBatch.from_arrays([*map(pa.array, places[:, new]), pa.array(listed, codes_type)], names=["row", "start", "end", "codes"])


def counted_repeats(texts: DataFrame) -> DataFrame:
    """row, start and end of repeated stretches at the frequent anchors (`keys`) of texts (row, text, keys).

    Tasks find what repeats among their own texts; the distinct surroundings of each are
    compared with those of the others. Where surroundings are equal, every string is a repeat.
    """
    whole = ["first_code", "last_code", "strings"]
    found = written(texts.mapInArrow(surroundings, "row long, start long, end long, codes array<long>"), "surroundings")
    places = found.filter("codes IS NOT NULL").select(
        "*", F.get("codes", F.lit(0)).alias("first_code"), F.element_at("codes", -1).alias("last_code"), F.size("codes").alias("strings")
    )
    distinct = written(
        places.groupBy(*whole).agg(F.count("*").alias("places"), F.first(F.struct("row", "start", "codes")).alias("one")).select(*whole, "places", "one.*"),
        "distinct_surroundings",
    )
    copied = broadcast_if_small(distinct.filter("places > 1").select(*whole))
    equal = found.filter("codes IS NULL").unionByName(places.join(copied, whole, "left_semi").select(*found.columns)).select("row", "start", "end")

    strings = distinct.select("row", "start", "places", F.posexplode("codes").alias("at", "code"))
    repeated = written(strings.groupBy("code").agg(F.sum("places").alias("places")).filter("places > 1").select("code"), "repeated_strings")
    found = strings.filter("places = 1").join(broadcast_if_small(repeated), "code", "left_semi")
    at = found.groupBy("row", "start").agg(F.sort_array(F.collect_list("at")).alias("at"))
    # Neighbouring strings form one stretch.
    begins = F.filter("at", lambda x, k: F.coalesce(F.try_element_at("at", F.when(k > 0, k)) != x - 1, F.lit(True)))
    ends = F.filter("at", lambda x, k: F.coalesce(F.try_element_at("at", k + 2) != x + 1, F.lit(True)))
    stretches = at.select("row", "start", F.explode(F.arrays_zip(begins.alias("begin"), ends.alias("end"))).alias("run"))
    single = stretches.select("row", (F.col("start") + F.col("run.begin")).alias("start"), (F.col("start") + F.col("run.end") + PASSAGE_BYTES).alias("end"))
    return equal.unionByName(single)


class Suffix(NamedTuple):
    """Text from an anchor on, as far as its strings reach, and the text before it."""

    text: bytes
    before: bytes
    last: int  # distance from the anchor back to the last start of a string
    row: int
    at: int


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of a and b, of which `known` bytes are known to be equal."""
    size = min(len(a), len(b))
    differing = int.from_bytes(a[known:size]) ^ int.from_bytes(b[known:size])
    return size - (differing.bit_length() + 7) // 8


def front_coded(suffixes: list[Suffix]) -> dict[str, list]:
    """A sorted run: each suffix as the prefix length it shares with the one before and the rest.

    What precedes the anchor is coded the same way, read backwards.
    """
    suffixes.sort()
    columns: dict[str, list] = {name: [] for name in RUN_FIELDS}
    text = before = b""
    for s in suffixes:
        backwards = s.before[::-1]
        for name, old, new in (("", text, s.text), ("before_", before, backwards)):
            shared = len(new) if new == old else shared_prefix(old, new)
            columns[f"{name}shared"].append(shared)
            columns[f"{name}rest"].append(new[shared:])
        text, before = s.text, backwards
        for name in ("last", "row", "at"):
            columns[name].append(getattr(s, name))
    return columns


RUN_FIELDS = {"shared": "int", "rest": "binary", "before_shared": "int", "before_rest": "binary", "last": "int", "row": "long", "at": "long"}
ARROW_KINDS = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
RUN_SCHEMA = "part long, " + ", ".join(f"{n} array<{k}>" for n, k in RUN_FIELDS.items())


def sorted_runs(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Front-coded runs of the suffixes at the rows' repeated anchors (`keys`), one for each of `parts` merges."""

    def emitted(runs: dict[int, list[Suffix]]) -> Iterator[pa.RecordBatch]:
        for part, suffixes in runs.items():
            columns = front_coded(suffixes)
            arrays = [pa.array([columns[n]], pa.list_(ARROW_KINDS[k])) for n, k in RUN_FIELDS.items()]
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), *arrays], names=["part", *RUN_FIELDS])

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[int, list[Suffix]] = {}
        held = 0
        for part, texts in text_steps(batches):
            rows = part.column("row").to_pylist()
            found = np.stack(anchors(texts))
            wanted = np.unique(part.column("keys").flatten().to_numpy(zero_copy_only=False))
            for k, at, first, last, key in found[:, np.isin(found[4], wanted)].T.tolist():
                text = texts[k]
                suffix = Suffix(text[at : last + PASSAGE_BYTES], text[first:at], at - last, rows[k], at)
                runs.setdefault(key % parts, []).append(suffix)
                held += 1
            if held >= RUN_SUFFIXES:
                yield from emitted(runs)
                runs, held = {}, 0
        yield from emitted(runs)

    return made


def decoded(run: dict[str, list]) -> Iterator[tuple[int, Suffix]]:
    """The suffixes of a front-coded run, each with the prefix length it shares with the one before."""
    text = before = b""
    for shared, rest, before_shared, before_rest, last, row, at in zip(*(run[n] for n in RUN_FIELDS), strict=True):
        text, before = text[:shared] + rest, before[:before_shared] + before_rest
        yield shared, Suffix(text, before[::-1], last, row, at)


def merged(runs: list[Iterator[tuple[int, Suffix]]]) -> Iterator[tuple[int, Suffix]]:
    """All runs' suffixes in order, each with the prefix length it shares with the one before.

    A loser tree: every inner node keeps the loser of its match. A contender's known prefix
    is the one it shares with the last winner; the longer it is, the smaller the suffix, and
    only on a tie are bytes compared, from the known prefix on.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    done = (-1, None, size)
    runs = [*runs, *(iter(()) for _ in range(size - len(runs)))]

    def following(run: int) -> tuple[int, Suffix | None, int]:
        entry = next(runs[run], None)
        return (*entry, run) if entry else done

    def match(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        """Winner and loser; the loser's known prefix becomes the one it shares with the winner."""
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        if a[1] is None:
            return a, b
        one, two = a[1].text, b[1].text
        shared = shared_prefix(one, two, a[0])
        if one[shared:] <= two[shared:]:
            return a, (shared, *b[1:])
        return b, (shared, *a[1:])

    losers: list[tuple] = [done] * size
    level = [(0, *following(k)[1:]) if size else done for k in range(size)]
    level = [c if c[1] is not None else done for c in level]
    node = size
    while len(level) > 1:
        node //= 2
        matches = [match(level[2 * k], level[2 * k + 1]) for k in range(node)]
        losers[node : 2 * node] = [loser for _, loser in matches]
        level = [winner for winner, _ in matches]
    winner = level[0]
    while winner[1] is not None:
        yield winner[0], winner[1]
        run = winner[2]
        winner = following(run)
        node = (run + size) // 2
        while node:
            winner, losers[node] = match(winner, losers[node])
            node //= 2


def repeats(group: list[Suffix]) -> Iterator[tuple[int, int, int]]:
    """row, start and end of the bytes in strings that start at two places of the group."""
    if len(group) < 2:
        return
    alike = all(s.text == group[0].text and s.before == group[0].before for s in group)
    places: dict[int, int] = {}
    starts = []
    if not alike:
        for s in group:
            whole = s.before + s.text
            codes = [hash(whole[k : k + PASSAGE_BYTES]) for k in range(len(s.before) - s.last + 1)]
            starts.append(codes)
            for code in codes:
                places[code] = places.get(code, 0) + 1
    for n, s in enumerate(group):
        first = s.at - len(s.before)
        if alike:
            yield s.row, first, s.at - s.last + PASSAGE_BYTES
            continue
        end = -1
        for k, code in enumerate(starts[n]):
            if places[code] > 1:
                if k > end - PASSAGE_BYTES + 1:
                    if end >= 0:
                        yield s.row, first + begin, first + end
                    begin = k
                end = k + PASSAGE_BYTES
        if end >= 0:
            yield s.row, first + begin, first + end


def merge_runs(runs: pa.Table) -> pa.Table:
    """Merge the runs of one part and return the repeated stretches of its rows."""
    found, group = [], []
    for shared, suffix in merged([decoded(run) for run in runs.drop_columns("part").to_pylist()]):
        if shared < ANCHOR_BYTES:
            found += repeats(group)
            group = []
        group.append(suffix)
    found += repeats(group)
    columns = zip(*found, strict=True) if found else ([], [], [])
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["row", "start", "end"])


def cut(text: bytes, stretches: list[tuple[int, int]]) -> tuple[bytes, int]:
    """text without the stretches, and how many separate ones they form."""
    kept, at, spans = [], 0, 0
    reached = -1
    for start, end in sorted(stretches):
        if start > reached:
            kept.append(text[at:start])
            spans += 1
        reached = at = max(reached, end)
    return b"".join([*kept, text[at:]]), spans


def without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in text_steps(batches):
        stretches = [[(s["start"], s["end"]) for s in x or ()] for x in part.column("stretches").to_pylist()]
        results = [cut(t, s) for t, s in zip(texts, stretches, strict=True)]
        columns = [
            part.column("doc_id"),
            pa.array([len(t) for t in texts], pa.int64()),
            pa.array([len(t) - len(kept) for t, (kept, _) in zip(texts, results, strict=True)], pa.int64()),
            pa.array([spans for _, spans in results], pa.int64()),
            pa.array([kept for kept, _ in results], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_anchors(found: DataFrame, most_merged: int) -> DataFrame:
    """Per row of found (key, places, rows) with anchors seen twice or more: their keys, and frequent, those seen over most_merged times."""
    counts = written(found.groupBy("key").agg(F.sum("places").alias("places")).filter("places > 1"), "anchor_counts")
    often = broadcast_if_small(counts.filter(F.col("places") > most_merged).select("key", F.lit(True).alias("often")))
    marked = found.join(often, "key", "left")
    # Frequent anchors stay where they are; only the others are dealt by key.
    others = marked.filter("often IS NULL").join(counts.filter(F.col("places") <= most_merged), "key", "left_semi")
    rows = marked.filter("often").unionByName(others).select(F.explode("rows").alias("row"), "key", "often").groupBy("row")
    return written(
        rows.agg(F.collect_set(F.when(F.col("often").isNull(), F.col("key"))).alias("keys"), F.collect_set(F.when(F.col("often"), F.col("key"))).alias("frequent")),
        "repeated_anchors",
    )


def equal_texts(texts: DataFrame) -> DataFrame:
    """row, end (its size in bytes) and first_row of every text of texts that holds a string and occurs more than once."""
    sized = texts.select("row", "digest", F.octet_length("text").cast("long").alias("end")).filter(F.col("end") >= PASSAGE_BYTES)
    repeated = sized.groupBy("digest").agg(F.min("row").alias("first_row"), F.count("*").alias("texts")).filter("texts > 1")
    repeated = broadcast_if_small(written(repeated.select("digest", "first_row"), "copied_texts"))
    return written(sized.join(repeated, "digest").select("row", "end", "first_row"), "copies")


def remove_repeated_passages(docs: DataFrame, most_merged: int = MERGED_PLACES) -> DataFrame:
    """Per row of docs (doc_id, text): doc_id, n_bytes, n_removed, n_spans and kept, the bytes left.

    Cutting inside a character leaves its other bytes; decode `kept` with errors ignored.
    """
    texts = written(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", F.sha2("text", 256).alias("digest")), "texts")
    copies = equal_texts(texts)
    distinct = texts.join(broadcast_if_small(copies.filter("row > first_row").select("row")), "row", "left_anti")
    found = written(distinct.select("row", "text").mapInArrow(anchor_keys, "key long, places long, rows array<long>"), "anchors")
    chosen = repeated_anchors(found, most_merged)
    sums = [F.coalesce(F.sum(F.size(c)), F.lit(0)) for c in ("keys", "frequent")]
    merged_count, frequent_count = chosen.agg(*sums).first()
    small = F.broadcast if merged_count + frequent_count + copies.count() <= BROADCAST_ANCHORS else lambda df: df
    parts = max(1, merged_count // MERGE_SUFFIXES)
    merging = small(chosen.filter(F.size("keys") > 0).select("row", "keys"))
    runs = texts.select("row", "text").join(merging, "row").mapInArrow(sorted_runs(parts), RUN_SCHEMA)
    repeats_found = runs.groupBy("part").applyInArrow(merge_runs, "row long, start long, end long")
    if frequent_count:
        counting = small(chosen.filter(F.size("frequent") > 0).select("row", F.col("frequent").alias("keys")))
        repeats_found = repeats_found.unionByName(counted_repeats(texts.select("row", "text").join(counting, "row")))
    repeats_found = repeats_found.unionByName(copies.select("row", F.lit(0).cast("long").alias("start"), "end"))
    stretches = written(repeats_found.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("stretches")), "repeats")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        texts.join(small(stretches), "row", "left")
        .select("doc_id", "text", "stretches")
        .mapInArrow(without_repeats, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, what was removed, and a digest of what is left."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
