"""Sets of word shingles, and which of them are similar among those that share a group.

Operators that look for near duplicates put every set into groups such that similar sets meet
in one. This module finds the links within groups without listing all pairs of a group:

1. A group's leader is the set that has most company over all its groups. Copies with few
   changes have most, and whatever is similar to another copy is mostly similar to them.
   Every set is compared with its leaders exactly.
2. In a group that still holds several components, the sets outside its largest component are
   compared with the others by wide parity sketches: every shingle flips one bit, so the number
   of bits in which two sketches differ never exceeds the number of shingles in which the sets
   differ. Few pairs pass that are not similar. Each set first offers its nearest partner. Sets
   that have none are done; the others then offer all partners that are left in other components.
   What is offered is compared exactly.

So no link between components is lost, and a large group of copies costs a few comparisons
per copy. Large groups are compared in blocks.

Texts are split at ASCII white space after lower-casing A-Z. Text with fewer words than a
shingle is one shingle; a text without words, or NULL, has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import written
from churnlens.llm.components import connected_components
from churnlens.workspace import BROADCAST_ROW_LIMIT, broadcast_if_small, has_at_most

# Least similarity of linked sets, in percent.
SIMILARITY = 80

# Text hashed at once, and rows of shingles in one batch.
STEP_BYTES = 1 << 19
ROWS_PER_BATCH = 128
# Sets of one group compared in one task.
BLOCK_MEMBERS = 1024
# 64-bit words of sketches compared at once.
COMPARED_WORDS = 1 << 20
# Bits of a wide sketch for each shingle. More would tell sets just below the least similarity
# apart a little better, but sketches are moved once for every group of a set.
WIDE_BITS = 2

LONGEST_SHINGLE = 5
WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
BYTE_CODES = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)
PLACE_CODES = np.random.default_rng(2).integers(1, 2**63, LONGEST_SHINGLE + 1, np.uint64) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-scattered 64-bit codes of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


# Few are kept, or a very long text's would stay in memory.
@lru_cache(maxsize=4)
def powers(base: int, count: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(count, base, np.uint64))])


def word_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all words of the texts in order, and where each text's words end."""
    data = [t.encode().lower() for t in texts]
    text = np.frombuffer(b" ".join([b"", *data, b""]), np.uint8)
    blank = WHITE_SPACE[text]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    size = 1 << len(text).bit_length()
    summed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[text] * powers(int(BASE), size)[: len(text)], dtype=np.uint64)])
    # Dividing by the power at its start makes a word's code independent of its place.
    codes = mixed((summed[ends] - summed[starts]) * powers(pow(int(BASE), -1, 2**64), size)[starts])
    return codes, np.searchsorted(starts, np.cumsum([len(d) + 1 for d in data]) + 1)


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Each text's sorted distinct codes of shingles of `words` words."""
    codes, ends = word_codes(texts)
    joined = np.zeros(max(len(codes) - words + 1, 0), np.uint64)
    for place in range(words):
        joined += codes[place : place + len(joined)] * PLACE_CODES[place]
    joined = mixed(joined)
    sets, start = [], 0
    for end in ends.tolist():
        if end - start >= words:
            sets.append(np.unique(joined[start : end - words + 1]))
        else:
            whole = np.sum(codes[start:end] * PLACE_CODES[: end - start], keepdims=True, dtype=np.uint64) + PLACE_CODES[-1:]
            sets.append(mixed(whole) if end > start else codes[:0])
        start = end
    return sets


def most_differences(sizes: int | np.ndarray, similarity: int = SIMILARITY) -> int | np.ndarray:
    """In how many shingles similar sets of together `sizes` shingles differ at most."""
    return sizes * (100 - similarity) // (100 + similarity)


def set_code(shingles: np.ndarray) -> int:
    """A signed 64-bit code of a whole set."""
    return int(mixed(np.sum(mixed(shingles), keepdims=True, dtype=np.uint64)).view(np.int64)[0])


def sketch(shingles: np.ndarray, bits_each: int = 1) -> np.ndarray:
    """Parity bits, packed to bytes: at least `bits_each` for each shingle, a power of two in number."""
    bits = 1 << max(6, (len(shingles) * bits_each - 1).bit_length())
    return np.packbits((np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(bool), bitorder="little")


def folded(bits: np.ndarray, size: int) -> np.ndarray:
    """Sketches (one per row) brought to fewer items: halves laid over each other flip as the shorter sketch would."""
    while bits.shape[-1] > size:
        half = bits.shape[-1] // 2
        bits = bits[..., :half] ^ bits[..., half:]
    return bits


def steps(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of the batches with the shingle sets of their last column."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False)
        step = np.cumsum(sizes.astype(np.int64)) // STEP_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            part = batch.slice(start, end - start)
            yield part, shingle_sets([t or "" for t in part.column(part.num_columns - 1).to_pylist()], words)


def visiting(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set's shingles once for every leader it is to be compared with."""
    for part, sets in steps(batches, words):
        codes, visits = part.column("set").to_pylist(), part.column("visits").to_pylist()
        # Other texts under the same doc_id are not meant.
        rows = [(v["leader"], v["block"], codes[k], sets[k].tobytes()) for k in range(part.num_rows) if len(sets[k]) and set_code(sets[k]) == codes[k] for v in visits[k]]
        for at in range(0, len(rows), ROWS_PER_BATCH):
            columns = zip(*rows[at : at + ROWS_PER_BATCH], strict=True)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["leader", "block", "set", "shingles"])


def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members that are similar enough to the leader whose row comes before theirs."""
    leader, own = None, np.zeros(0, np.uint64)
    for batch in batches:
        found = []
        for k, node, data in zip(batch.column("leader").to_pylist(), batch.column("set").to_pylist(), batch.column("shingles").to_pylist(), strict=True):
            shingles = np.frombuffer(data, np.uint64)
            if k == node:
                leader, own = k, shingles
            elif k == leader:
                both = int(np.isin(shingles, own, assume_unique=True).sum())
                if both * 100 >= SIMILARITY * (len(own) + len(shingles) - both):
                    found.append((k, node))
        columns = zip(*found, strict=True) if found else ([], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b"])


def similar_pairs(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """The pairs (a, b) of sets whose exact similarity is high enough.

    Leaders with many members meet them in blocks, so no group of rows grows with the data.
    """
    sizes = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).alias("blocks"))
    members = pairs.join(sizes, "a").select(F.col("b").alias("set"), F.col("a").alias("leader"), F.pmod(F.xxhash64("b"), "blocks").alias("block"))
    leaders = sizes.select(F.col("a").alias("set"), F.col("a").alias("leader"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    single = written(members.unionByName(leaders), "comparisons")
    visits = single.groupBy("set").agg(F.collect_list(F.struct("leader", "block")).alias("visits")).join(sets.select("set", F.col("first_id").alias("_first_id")), "set")
    # A broadcast is bounded by the number of comparisons, not by that of sets.
    visits = F.broadcast(visits) if has_at_most(single, BROADCAST_ROW_LIMIT) else visits
    texts = docs.join(visits, docs["doc_id"] == F.col("_first_id")).select("set", "visits", docs["text"])
    rows = texts.mapInArrow(partial(visiting, words), "leader long, block long, set long, shingles binary")
    ordered = rows.repartition("leader", "block").sortWithinPartitions("leader", "block", F.col("set") != F.col("leader"))
    return ordered.mapInArrow(compared, "a long, b long")


def with_leaders(groups: DataFrame) -> DataFrame:
    """key, set and leader of every row of groups (key, set, company: how many sets share the key)."""
    central = groups.groupBy("set").agg(F.sum("company").alias("company"))
    leaders = groups.select("key", "set").join(central, "set").groupBy("key").agg(F.max(F.struct("company", "set")).alias("most"))
    return groups.select("key", "set").join(leaders, "key").select("key", "set", F.col("most.set").alias("leader"))


def sketched(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, sets in steps(batches, words):
        meant = [k for k, code in enumerate(part.column("set").to_pylist()) if len(sets[k]) and set_code(sets[k]) == code]
        columns = [part.column("set").take(pa.array(meant, pa.int64())), pa.array([len(sets[k]) for k in meant], pa.int64())]
        wide = pa.array([sketch(sets[k], WIDE_BITS).tobytes() for k in meant], pa.binary())
        yield pa.RecordBatch.from_arrays([*columns, wide], names=["set", "n_shingles", "sketch"])


def open_groups(groups: DataFrame, components: DataFrame) -> DataFrame:
    """The rows of groups that still hold several components: key, set, component, size of the group, sets outside its largest component, and whether this is one."""
    placed = groups.join(components.withColumnRenamed("node", "set"), "set", "left").select("key", "set", F.coalesce("component", "set").alias("component"))
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("members"))
    by_key = parts.groupBy("key").agg(F.max(F.struct("members", "component")).alias("main"), F.sum("members").alias("size"))
    # In a group of two the only pair has been compared.
    still = placed.join(by_key.filter("main.members < size AND size > 2"), "key")
    return still.select("key", "set", "component", "size", (F.col("size") - F.col("main.members")).alias("outside"), (F.col("component") != F.col("main.component")).alias("asks"))


def in_cells(rows: DataFrame) -> DataFrame:
    """rows dealt into cells in which every asking row meets every row of its group once, each cell of bounded size."""

    def blocks(of: str) -> F.Column:
        return F.ceil(F.col(of) / BLOCK_MEMBERS)

    def every(of: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), blocks(of) - 1))

    def one(of: str) -> F.Column:
        return F.pmod(F.xxhash64("set"), blocks(of))

    columns = ["set", "component", "n_shingles", "sketch"]
    asking = rows.filter("asks").select("key", every("size").alias("block"), one("outside").alias("asking_block"), F.lit(True).alias("asks"), *columns)
    asked = rows.select("key", one("size").alias("block"), every("outside").alias("asking_block"), F.lit(False).alias("asks"), *columns)
    cell = ["key", "block", "asking_block"]
    return asking.unionByName(asked).repartition(*cell).sortWithinPartitions(*cell)


def pairs_in_cells(nearest: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of sets in one cell that lie in different components and whose sketches are near; with `nearest`, only each asking set's nearest."""

    def cut(rows: pa.Table) -> list[int]:
        differs = sum(np.diff(rows.column(c).to_numpy()) != 0 for c in ("key", "block", "asking_block"))
        return (np.flatnonzero(differs) + 1).tolist()

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last cell of a batch waits for the next one.
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            rows = pa.Table.from_batches([*waiting, batch])
            cuts = [0, *cut(rows)]
            yield from (near_in_cell(rows.slice(start, end - start), nearest) for start, end in zip(cuts, cuts[1:], strict=False))
            waiting = rows.slice(cuts[-1]).to_batches()
        if waiting:
            yield near_in_cell(pa.Table.from_batches(waiting), nearest)

    return found


def near_in_cell(rows: pa.Table, nearest: bool) -> pa.RecordBatch:
    """The near pairs (a, b), a < b, of a cell's asking rows with its other rows."""
    nodes, components, sizes = (rows.column(c).to_numpy() for c in ("set", "component", "n_shingles"))
    asks = rows.column("asks").to_numpy()
    sketches = [np.frombuffer(s, np.uint64) for s in rows.column("sketch").to_pylist()]
    widths = np.array([len(s) for s in sketches])
    found = [np.zeros((3, 0), np.int64)]
    for width in np.unique(widths[asks]):
        own = np.flatnonzero(asks & (widths == width))
        # Similar sets have sketches of the same length, or of half or twice it.
        for other_width in np.unique(widths[~asks & (widths * 2 >= width) & (widths <= width * 2)]):
            others, size = np.flatnonzero(~asks & (widths == other_width)), min(width, other_width)
            bits = folded(np.stack([sketches[k] for k in others]), size)
            step = max(1, COMPARED_WORDS // bits.size)
            for at in range(0, len(own), step):
                a = own[at : at + step]
                differing = np.bitwise_count(folded(np.stack([sketches[k] for k in a]), size)[:, None] ^ bits[None]).sum(axis=2, dtype=np.int64)
                near = (differing <= most_differences(sizes[a, None] + sizes[None, others])) & (components[a, None] != components[None, others])
                x, y = np.nonzero(near)
                found.append(np.stack([a[x], others[y], differing[x, y]]))
    a, b, differing = np.concatenate(found, axis=1)
    if nearest:
        order = np.lexsort([nodes[b], differing, a])
        first = order[np.flatnonzero(np.diff(a[order], prepend=-1))]
        a, b = a[first], b[first]
    pairs = np.unique(np.sort([nodes[a], nodes[b]], axis=0), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in pairs], names=["a", "b"])


def links_in_groups(groups: DataFrame, near_leaders: Callable[[DataFrame], DataFrame], docs: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """Pairs (a, b) of similar sets that connect all similar sets that share a group.

    groups has key, set and leader; sets has set, first_id (a document that holds it) and shared
    (how many groups a similar set has in common with it at least). near_leaders may drop pairs
    of sets and leaders that can't be similar.
    """
    to_leaders = groups.filter("set != leader").select(F.col("leader").alias("a"), F.col("set").alias("b")).distinct()
    links = written(similar_pairs(written(near_leaders(to_leaders), "near_pairs"), docs, sets, words), "links")
    still = written(open_groups(groups, connected_components(links)), "open_groups")
    # A set in fewer open groups than it would share with a similar set has no partner left.
    partnered = still.groupBy("set").count().join(sets, "set").filter("count >= shared").select("set", F.col("first_id").alias("_first_id"))
    texts = docs.join(broadcast_if_small(written(partnered, "open_sets")), docs["doc_id"] == F.col("_first_id")).select("set", docs["text"])
    sketches = written(texts.mapInArrow(partial(sketched, words), "set long, n_shingles long, sketch binary"), "sketches").dropDuplicates(["set"])
    # Linking each set to its nearest partner first leaves few pairs between components.
    for nearest in (True, False):
        pairs = in_cells(still.join(sketches, "set")).mapInArrow(pairs_in_cells(nearest), "a long, b long").distinct()
        near = written(pairs, "near_pairs")
        links = written(links.union(similar_pairs(near, docs, sets, words)), "links")
        if nearest:
            # A set that asked a group and is near to no other one has no partner left there.
            with_partner = near.select(F.explode(F.array("a", "b")).alias("set")).distinct().withColumn("near", F.lit(True))
            left = still.join(with_partner, "set", "left").filter("NOT asks OR near").select("key", "set")
            still = written(open_groups(left, connected_components(links)), "open_groups")
    return links


def with_components(described: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every row of described (doc_id, n_shingles, set)."""
    # Documents are nodes of their own: a doc_id may stand for several texts.
    nodes = sets.select("set", "first_id")
    by_id = links.join(nodes.toDF("a", "id_a"), "a").join(nodes.toDF("b", "id_b"), "b").select("id_a", "id_b")
    copies = described.filter("doc_id IS NOT NULL AND n_shingles > 0").join(nodes, "set").filter("doc_id != first_id").select("doc_id", "first_id")
    components = connected_components(by_id.union(copies))
    return described.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
