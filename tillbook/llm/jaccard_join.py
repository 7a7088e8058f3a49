"""Joining texts whose sets of word n-grams are nearly equal.

All n-grams are put in one order, the rarest first. Two sets can only be similar enough if they
share an n-gram near the start of both, so sets meet in groups around such n-grams. Within a
group the n-grams are cut into fragments; each fragment gives the partial overlaps of all pairs at
once, and their sum decides which sets are linked. Only links that hold a group's components
together leave the task, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.llm.components import connected_components
from tillbook.llm.storage import written
from tillbook.llm.words import hashed_texts, run_hashes, scrambled

# The first screening looks at a part of all n-grams, by hash: this many times the part that two
# similar sets may not share, so that a set of unshared n-grams shows as such.
SCREENED = 1.4
BLOCK_SETS = 800
FRAGMENT_GRAMS = 4096


def gram_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams; all words as one if there are fewer than ``length``."""
    return np.unique(run_hashes(words, min(length, len(words)))) if len(words) else words


def linked_sets(sets: list[np.ndarray], percent: int, fragment_grams: int = FRAGMENT_GRAMS) -> np.ndarray:
    """Whether 100 * intersection >= percent * union, for each pair of sets.

    The n-grams that several sets hold are cut into fragments; a fragment's partial overlaps are
    the product of its membership matrix with itself.
    """
    sizes = np.array([len(s) for s in sets])
    grams, at, held_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    shared = held_by > 1
    rank = np.cumsum(shared) - 1
    owners, at = owners[shared[at]], rank[at[shared[at]]]
    order = np.argsort(at, kind="stable")
    owners, at = owners[order], at[order]
    overlap = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(shared.sum()), fragment_grams):
        begin, end = np.searchsorted(at, [first, first + fragment_grams])
        members = np.zeros((len(sets), fragment_grams), dtype=np.float32)
        members[owners[begin:end], at[begin:end] - first] = 1
        overlap += members @ members.T
    overlap = overlap.astype(np.int64)
    return 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)


def smallest_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest index it reaches."""
    labels = np.arange(len(linked))
    while True:
        nearest = np.where(linked, labels[None, :], len(linked)).min(axis=1)
        nearest = np.minimum(nearest, labels)[np.minimum(nearest, labels)]
        if (nearest == labels).all():
            return labels
        labels = nearest


def _least_overlap(n: Column, percent: int, with_larger: bool) -> Column:
    """N-grams that a set of ``n`` shares with any similar set, or with any similar one of at least its size."""
    return F.ceil(2 * percent * n / (100 + percent)) if with_larger else F.ceil(percent * n / 100)


def near_duplicate_groups(docs: DataFrame, length: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``n_shingles`` and ``component_id`` of each row.

    A text's set holds its distinct n-grams of ``length`` words, which stand between ASCII white
    space, with A-Z folded; a shorter text has one n-gram. Sets are linked if their intersection
    is at least ``percent`` hundredths of their union; a component is named by its smallest id.
    Null and empty texts have empty sets and are linked with nothing. Rows repeating an id count
    as one document if their texts agree. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [gram_set(words, length) for words in hashed_texts(batch.column(1), lower=True)]
            sums = [np.array([scrambled(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64) for salt in (1, 2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums)], names=["id", "n", "set", "set2"])

    rows = written(texts.mapInArrow(describe, T.StructType().add("id", id_type).add("n", "long").add("set", "long").add("set2", "long")), "gram-sets")
    distinct = rows.filter("n > 0").groupBy("set", "set2", "n").agg(F.min("id").alias("id"))

    # An n-gram of one set only is shared with no other: a set with too many of them has no partner.
    last = np.uint64(int(min(1.0, SCREENED * (100 - percent) / 100) * (2**64 - 2**11)))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [gram_set(words, length) for words in hashed_texts(batch.column(1), lower=True)]
            names = np.array([scrambled(s ^ np.uint64(1)).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
            sets = [s[: np.searchsorted(s, last, "right")] for s in sets]
            grams = np.concatenate([np.zeros(0, dtype=np.uint64), *sets])
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(np.repeat(names, [len(s) for s in sets]).view(np.int64))], names=["gram", "set"])

    own = (
        texts.mapInArrow(screen, "gram long, set long")
        .groupBy("gram")
        .agg(F.min("set").alias("set"), F.max("set").alias("last"))
        .filter(F.col("set") == F.col("last"))
        .groupBy("set")
        .agg(F.count("*").alias("own"))
    )
    n = F.col("n")
    open_sets = distinct.join(own, "set", "left").filter(F.coalesce("own", F.lit(0)) <= n - _least_overlap(n, percent, False)).select("id")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [gram_set(words, length) for words in hashed_texts(batch.column(1), lower=True)]
            offsets = pa.array(np.cumsum([0, *map(len, sets)], dtype=np.int32))
            flat = pa.array(np.concatenate([np.zeros(0, dtype=np.uint64), *sets]).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, flat)], names=["id", "grams"])

    spelled = T.StructType().add("id", id_type).add("grams", T.ArrayType(T.LongType()))
    sets = written(texts.join(open_sets, "id", "left_semi").mapInArrow(spell, spelled).dropDuplicates(["id"]), "open-sets")

    links = connected_components(_links(sets, percent, id_type))
    named = distinct.join(links, distinct["id"] == links["node"], "left").select("set", "set2", "n", F.coalesce("component", "id").alias("component"))
    return rows.join(named, ["set", "set2", "n"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def _links(sets: DataFrame, percent: int, id_type: T.DataType) -> DataFrame:
    """Links (``a``, ``b``) between similar sets that give the same components as all links."""
    grams = sets.select("id", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    held_by = grams.groupBy("gram").agg(F.count("*").alias("sets")).filter("sets > 1")
    n = F.col("n")
    by_set = Window.partitionBy("id")
    # N-grams of one set only come first in the order, so the shared ones start after them.
    place = F.row_number().over(by_set.orderBy("sets", "gram")) + n - F.count("*").over(by_set)
    starts = written(
        grams.join(held_by, "gram")
        .select("id", "gram", "n", place.alias("place"), (n - F.count("*").over(by_set)).alias("own"))
        .filter(F.col("place") <= n - _least_overlap(n, percent, False) + 1)
        .withColumn("leads", F.col("place") <= n - _least_overlap(n, percent, True) + 1),
        "set-starts",
    )
    # Sets that start with a common n-gram gather around the one with the fewest n-grams of its own.
    hubs = starts.groupBy("gram").agg(F.min(F.struct("own", "id")).alias("hub"), F.count("*").alias("n"), F.max("leads").alias("leads"))
    members = starts.join(hubs.filter("n > 1 and leads").select("gram", F.col("hub.id").alias("hub")), "gram").select("hub", "id").distinct()
    # A large group is cut into blocks, and every two blocks meet in a task of their own.
    blocks = members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (k != F.col("block")) | (F.col("blocks") == 1))
    dealt = (
        members.join(blocks, "hub")
        .withColumn("block", block)
        .withColumn("other", F.explode(others))
        .select("hub", "id", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        .join(sets, "id")
    )
    found = T.StructType().add("a", id_type).add("b", id_type)

    def link(group: pa.Table) -> pa.Table:
        ids = group.column("id").combine_chunks()
        order = pa.compute.sort_indices(ids)
        ids = ids.take(order)
        held = group.column("grams").combine_chunks().take(order)
        reached = smallest_reached(linked_sets([s.values.to_numpy() for s in held], percent))
        moved = np.flatnonzero(reached != np.arange(len(reached)))
        return pa.table({"a": ids.take(pa.array(reached[moved])), "b": ids.take(pa.array(moved))})

    return dealt.groupBy("hub", "i", "j").applyInArrow(link, found)


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group, the row with the smallest id."""
    groups = near_duplicate_groups(docs, id_col=id_col, **options)
    copies = groups.filter(F.col(id_col) != F.col("component_id")).select(id_col)
    return docs.join(copies, id_col, "left_anti").select(*docs.columns)
