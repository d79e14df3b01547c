"""Near-duplicate documents by the exact Jaccard similarity of word n-grams.

Two documents link when ``100 * |A & B| >= percent * |A | B|`` for their sets
of distinct word n-grams. The join finds every link without comparing all
pairs:

1. Documents with equal sets become one class, led by the smallest id.
2. Tokens are ordered by how many documents have them, counted in a table of
   fixed size. A set is indexed by a prefix of its tokens in this order: rare
   tokens one by one, all others in combinations of tokens of the same class. The
   prefix is so long that linked sets must have an index key in common.
   Passages that many documents quote come last in the order, so they do not
   bring documents together.
3. Documents that share keys, directly or through others, form a candidate
   group. Inside each group the full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsframe.llm.components import connected_components
from opsframe.llm.words import batches_of, mix, shingle_sets
from opsframe.plans.common import materialize

# Shingles compared at once in one task; larger candidate groups are compared
# block against block in several tasks.
BLOCK_SHINGLES = 1 << 20
# Cells of the table that counts tokens by hash, whatever the size of the corpus.
CELLS = 1 << 22
PAGE = 1 << 16
# Documents that a token indexed alone can have, at most.
RARE = 16


def frequency_table(texts: DataFrame, width: int) -> np.ndarray:
    """For each token hash cell, an upper bound of its documents on a scale of 0 to 255.

    The scale is exact up to ``RARE`` and logarithmic beyond. Tasks count up to 255
    a cell and pass on pages of the table; the pages are added up by other tasks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(CELLS, np.uint8)
        for batch in batches:
            values = batch.column(0).to_pylist()
            for part in batches_of(values):
                cells = np.concatenate([cell_of(s) for s in shingle_sets(values[part], width)])
                found, times = np.unique(cells, return_counts=True)
                table[found] = np.minimum(table[found] + times, 255)
        pages = table.reshape(-1, PAGE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(pages), dtype=np.int32)), pa.array([page.tobytes() for page in pages], pa.binary())],
            ["page", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for page, counts in zip(*[c.to_pylist() for c in batch.columns]):
                total = totals.setdefault(page, np.zeros(PAGE, np.int64))
                total += np.frombuffer(counts, np.uint8)
        coded = [np.minimum(np.where(t <= RARE, t, RARE + 8 * np.log2(np.maximum(t, 1) / RARE)), 255).astype(np.uint8).tobytes()
                 for t in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(coded, pa.binary())], ["page", "counts"])

    schema = "page int, counts binary"
    pages = texts.mapInArrow(count, schema).repartition(CELLS // PAGE, "page").mapInArrow(add, schema).toPandas()
    table = np.zeros((CELLS // PAGE, PAGE), np.uint8)
    for page, counts in zip(pages["page"], pages["counts"]):
        table[page] = np.frombuffer(counts, np.uint8)
    return table.reshape(-1)


def cell_of(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(40)).astype(np.int64) % CELLS


def class_counts(size: int, percent: int, together: int) -> range:
    """Logarithms of the numbers of token classes that a set of ``size`` is indexed with.

    The numbers are powers of two, so that a set and its smaller partner have one in
    common. More classes give fewer combinations but a longer prefix; the tokens that
    they can hide must be fewer than those a partner shares.
    """
    smallest = -(-size * percent // 100)
    share = min(together * (100 - percent), percent // together)
    first, last = [max(1, (n * share // 100).bit_length()) for n in (smallest, size)]
    return range(first - 1, last)


def combinations_of(tokens: np.ndarray, place: np.ndarray, together: int) -> np.ndarray:
    """Sums of every ``together`` tokens of the same class; equal classes are neighbours."""
    mixed, n = mix(tokens), len(tokens)
    # Places in each class after a token: how far a combination can go on from it.
    ends = np.searchsorted(place, place, "right")
    sums, last = tokens, np.arange(n)
    for _ in range(together - 1):
        more = ends[last] - last - 1
        sums, first = np.repeat(sums, more), np.repeat(last + 1, more)
        last = first + np.arange(len(first)) - np.repeat(np.cumsum(more) - more, more)
        sums = sums + mixed[last]
    return sums


def index_keys(tokens: np.ndarray, frequency: np.ndarray, percent: int, together: int = 2, rare_up_to: int = RARE) -> np.ndarray:
    """Index keys of one set: hashes of rare tokens and of combinations of other tokens.

    Linked, unequal sets have a key in common. If no key were shared, the sets could
    share no rare token of the prefix and ``together - 1`` other tokens of each class
    at most; the prefix has enough tokens besides these to rule out a link. Sets too
    small to be linked with an unequal one have no keys.
    """
    size = len(tokens)
    overlap = -(-size * percent // 100)          # tokens shared with any partner, at least
    if 100 * size < percent * (size + 1):
        return np.zeros(0, np.uint64)
    weight = frequency[cell_of(tokens)]
    order = np.lexsort((tokens, weight))
    tokens, rare = tokens[order], weight[order] <= rare_up_to
    found = []
    for power in class_counts(size, percent, together):
        place = (tokens & np.uint64((1 << power) - 1)).astype(np.int64)
        by_class = np.lexsort((np.arange(size), place, rare))
        # A token counts if its class has had enough others before it.
        start = np.ones(size, bool)
        start[1:] = (place[by_class][1:] != place[by_class][:-1]) | (rare[by_class][1:] != rare[by_class][:-1])
        nth = np.arange(size) - np.flatnonzero(start)[np.cumsum(start) - 1]
        counted = np.empty(size, bool)
        counted[by_class] = nth >= together - 1
        length = int(np.searchsorted(np.cumsum(counted | rare), size - overlap + 1)) + 1
        found.append(mix(tokens[:length][rare[:length]]))
        others = by_class[(by_class < length) & ~rare[by_class]]
        found.append(mix(combinations_of(tokens[others], place[others], together) + np.uint64(power)))
    return np.unique(np.concatenate(found))


def share_keys(ids: np.ndarray, keys: list[np.ndarray]) -> tuple[pa.ListArray, pa.ListArray]:
    """Leave each key with the smallest id that has it, and link the others to that one.

    Returns the keys left and the linked ids of each document, so a key that very
    many documents have is passed on once a batch.
    """
    owner = np.repeat(np.arange(len(ids)), [len(k) for k in keys])
    flat = np.concatenate(keys)
    order = np.lexsort((ids[owner], flat))
    flat, owner = flat[order], owner[order]
    first = np.ones(len(flat), bool)
    first[1:] = flat[1:] != flat[:-1]
    least = owner[np.flatnonzero(first)[np.cumsum(first) - 1]]
    links = np.unique(np.stack([owner[~first], least[~first]], axis=1), axis=0)

    def lists(places: np.ndarray, values: np.ndarray) -> pa.ListArray:
        by_place = np.argsort(places, kind="stable")
        ends = np.cumsum(np.bincount(places, minlength=len(ids)))
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(values[by_place]))

    return lists(owner[first], flat[first].view(np.int64)), lists(links[:, 0], ids[links[:, 1]])


def set_table(docs: DataFrame, width: int, percent: int, together: int, rare_up_to: int) -> DataFrame:
    """Per document ``(id, text)``: set size, two sums that identify the set, and its index keys.

    Documents of one batch that share a key are linked in ``near`` already.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequency_table(docs.select("text"), width))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for part in batches_of(texts):
                some = ids.slice(part.start, part.stop - part.start)
                sets = shingle_sets(texts[part], width)
                keys = [index_keys(s if known else s[:0], shared.value, percent, together, rare_up_to)
                        for s, known in zip(sets, some.is_valid().to_pylist())]
                sums = np.array([(s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64)
                left, near = share_keys(some.fill_null(0).to_numpy(), keys)
                yield pa.RecordBatch.from_arrays(
                    [some, pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]), left, near],
                    ["id", "n_shingles", "sum_a", "sum_b", "keys", "near"])

    return docs.select("id", "text").mapInArrow(
        rows, "id long, n_shingles long, sum_a long, sum_b long, keys array<long>, near array<long>")


def linked_groups(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Smallest id that each set reaches through links, by comparing the sets exactly."""
    order = np.argsort(ids, kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    _, codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    present = np.zeros(codes.max() + 1, bool)
    root = np.full(len(order), -1)
    waiting = np.arange(len(order))
    flat, offsets = codes, starts              # tokens of the waiting sets
    for first in range(len(order)):
        if root[first] >= 0:
            continue
        root[first] = first
        frontier = [first]
        while frontier and len(waiting):
            at = frontier.pop()
            own = codes[starts[at]:ends[at]]
            present[own] = True
            common = np.add.reduceat(present[flat], offsets, dtype=np.int64)
            present[own] = False
            union = sizes[waiting] + len(own) - common
            hit = (100 * common >= percent * union) | (waiting == at)
            if hit.any():
                fresh = waiting[hit]
                frontier += [int(x) for x in fresh if root[x] < 0]
                root[fresh] = first
                keep = ~hit
                flat = flat[np.repeat(keep, sizes[waiting])]
                waiting = waiting[keep]
                offsets = np.cumsum(sizes[waiting]) - sizes[waiting]
    out = np.empty(len(order), np.int64)
    out[order] = ids[order][root]
    return out


def _verify(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Exact links inside each candidate group, as edges to its smallest linked member."""
    groups = members.groupBy("group").agg(
        F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = members.join(groups, "group").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # Every pair of blocks meets in one task; a group of one block is one task.
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != F.col("block")))
    placed = placed.withColumn("other", F.explode(others)).select(
        "id", "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    texts = placed.join(docs, "id").dropDuplicates(["id", "group", "low", "high"])

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        ids, found = rows["id"].to_numpy(), []
        values = rows["text"].tolist()
        for part in batches_of(values):
            found += shingle_sets(values[part], width)
        return pd.DataFrame({"a": ids, "b": linked_groups(ids, found, percent)})

    return texts.groupBy("group", "low", "high").applyInPandas(links, "a long, b long").filter("a <> b")


def _through_least(edges: DataFrame) -> DataFrame:
    """The same groups with fewer edges ``(a, b)``, ``b < a``.

    Members of a large group meet several leaders each. Linking a member only
    with its least leader, and its other leaders with that one, leaves about one
    edge a member.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    pairs = edges.join(least, "a").select(F.explode(F.array(
        F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("edge"))
    return pairs.select("edge.*").filter("a <> b").distinct()


def candidate_edges(sets: DataFrame) -> DataFrame:
    """``(a, b)``: documents of ``set_table`` that share a key, each with the least one."""
    keyed = sets.select("id", F.explode("keys").alias("key"))
    shared = keyed.select(F.col("id").alias("a"), F.min("id").over(Window.partitionBy("key")).alias("b")).filter("a <> b")
    return shared.union(sets.select(F.col("id").alias("a"), F.explode("near").alias("b"))).distinct()


def ngram_components(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                     together: int = 2, rare_up_to: int = RARE) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    ``percent`` is 70 at least. ``together`` tokens make an index key, but those in
    ``rare_up_to`` documents or fewer are keys alone. Short shingles meet by chance in
    unrelated texts, so they need larger combinations and no keys alone.

    ``component_id`` is the smallest id reachable through links, the row's own
    included. Texts with fewer than ``width`` words are one shingle of all
    their words. NULL, empty and blank texts have no shingles and link with
    nothing. Rows that repeat an id are expected to repeat its text. Rows without
    an id get the group of an equal text, if there is one. Other columns are
    ignored, and a table without rows gives none.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = materialize(set_table(docs, width, percent, together, rare_up_to), "shingles")
    same = ["n_shingles", "sum_a", "sum_b"]
    full = sets.filter("n_shingles > 0").select("id", *same)
    named = materialize(full.join(full.groupBy(*same).agg(F.min("id").alias("lead")), same)
                        .select("id", "n_shingles", "lead"), "leaders")
    leads = named.select("id", "lead").distinct()
    edges = (candidate_edges(sets).join(leads.withColumnsRenamed({"id": "a", "lead": "of_a"}), "a")
             .join(leads.withColumnsRenamed({"id": "b", "lead": "of_b"}), "b"))
    edges = materialize(edges.filter("of_a <> of_b").select(
        F.greatest("of_a", "of_b").alias("a"), F.least("of_a", "of_b").alias("b")).distinct(), "candidates")
    groups = connected_components(_through_least(edges)).select(F.col("node").alias("id"), F.col("component").alias("group"))
    members = named.filter("id = lead").select("id", "n_shingles").distinct().join(groups, "id")
    links = connected_components(_verify(docs, members, width, percent)).select(F.col("node").alias("lead"), "component")
    found = named.join(links, "lead", "left").select("id", "n_shingles", F.coalesce("component", "lead").alias("component_id"))
    return found.union(sets.filter("n_shingles = 0").select("id", "n_shingles", "id"))


def keep_one_per_group(docs: DataFrame, width: int = 5, percent: int = 80,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose id is the smallest of its near-duplicate group.

    Rows without an id stay, and so do rows that repeat the id of a row that stays.
    """
    found = ngram_components(docs, width, percent, id_col, text_col)
    dropped = found.filter("component_id <> id").select(F.col("id").alias(id_col))
    return docs.join(dropped, id_col, "left_anti")
