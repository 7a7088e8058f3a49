"""Hard negatives for contrastive training, found with R-trees over the vectors.

A hard negative of an anchor and one of its positives has another label, yet scores nearly as high
as the positive. Vectors are packed into trees by sort-tile-recursive order: the table is dealt out
by label and first component, and each task tiles its rows further, component by component. A
node's box bounds the inner product of everything in it with an anchor. So a best-first search
leaves out boxes whose bounds lie outside the wanted scores, or below the weakest result so far,
and still finds exactly what comparing all rows would find.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.storage import written

LEAF, FAN_OUT = 256, 8
ROWS_IN_TASK = 10_000
ANCHORS_AT_ONCE = 20_000  # bounds what is sent to every task
ANY = 1 << 62


def dense(vectors: pa.Array, width: int) -> np.ndarray:
    """Whole-number vectors as rows of a matrix; shorter ones are filled up with zeros."""
    lengths = np.asarray(vectors.value_lengths())
    out = np.zeros((len(vectors), max(width, int(lengths.max(initial=0)))), dtype=np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.asarray(vectors.flatten())
    return out


class Tree(NamedTuple):
    """Boxes around rows: ``low`` and ``high`` corners, the label if all rows share it (else -1, as a
    place in the labels), and either child nodes or, in a leaf, rows ``first`` to ``last``."""

    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    label: np.ndarray
    children: list[list[int]]
    first: list[int]
    last: list[int]
    top: list[int]


def _tiled(rows: np.ndarray, vectors: np.ndarray, component: int) -> list[np.ndarray]:
    """Leaves of at most ``LEAF`` rows: slabs along one component, then tiles along the next."""
    if len(rows) <= LEAF:
        return [rows]
    leaves = math.ceil(len(rows) / LEAF)
    deeper = max(1, min(vectors.shape[1] - component, math.ceil(math.log2(leaves))))
    slabs = math.ceil(round(leaves ** (1 / deeper), 9))
    column = vectors[rows, min(component, vectors.shape[1] - 1)]
    size = math.ceil(leaves / slabs) * LEAF
    rows = rows[np.argsort(column, kind="stable")]
    return [leaf for at in range(0, len(rows), size) for leaf in _tiled(rows[at : at + size], vectors, component + 1)]


def packed_tree(vectors: np.ndarray, labels: np.ndarray) -> Tree:
    """An R-tree whose subtrees each hold one label."""
    order, low, high, label, children, first, last, top = [], [], [], [], [], [], [], []
    at = 0
    for one in np.unique(labels):
        level = []
        for leaf in _tiled(np.flatnonzero(labels == one), vectors, 0):
            level.append(len(low))
            low.append(vectors[leaf].min(axis=0)), high.append(vectors[leaf].max(axis=0))
            children.append([]), first.append(at), last.append(at + len(leaf)), label.append(one)
            order.append(leaf)
            at += len(leaf)
        while len(level) > FAN_OUT:
            above = []
            for start in range(0, len(level), FAN_OUT):
                under = level[start : start + FAN_OUT]
                above.append(len(low))
                low.append(np.min([low[n] for n in under], axis=0)), high.append(np.max([high[n] for n in under], axis=0))
                children.append(under), first.append(0), last.append(0), label.append(one)
            level = above
        top += level
    return Tree(np.concatenate(order), np.array(low), np.array(high), np.array(label), children, first, last, top)


class Wanted:
    """The best ``k`` rows with a score from ``low`` to ``high``; equal scores go by smaller id."""

    def __init__(self, low: int, high: int, k: int):
        self.low, self.high, self.k = low, high, k
        self.best: list[tuple] = []

    def offer(self, score: int, row_id: object) -> None:
        if self.low <= score <= self.high:
            self.best = heapq.nsmallest(self.k, [*self.best, (-score, row_id is None, row_id)], key=lambda x: x[: 2 + (not x[1])])
            if len(self.best) == self.k:
                self.low = -self.best[-1][0]  # strictly lower scores cannot enter any more


def search(tree: Tree, nodes: list[int], lowest: np.ndarray, highest: np.ndarray, anchor: np.ndarray, vectors: np.ndarray, wanted: list[Wanted], ids: pa.Array, own_id: object) -> None:
    """Offer to ``wanted`` all rows below ``nodes`` that can matter, most promising boxes first.

    ``lowest`` and ``highest`` bound the scores in each node."""
    useful = lambda node: any(highest[node] >= w.low and lowest[node] <= w.high for w in wanted)
    queue = [(-highest[n], n) for n in nodes if useful(n)]
    heapq.heapify(queue)
    while queue:
        bound, node = heapq.heappop(queue)
        if -bound < min(w.low for w in wanted):
            return
        if not useful(node):
            continue
        for child in tree.children[node]:
            if useful(child):
                heapq.heappush(queue, (-highest[child], child))
        if not tree.children[node]:
            scores = vectors[tree.first[node] : tree.last[node]] @ anchor
            for at in np.flatnonzero((scores >= min(w.low for w in wanted)) & (scores <= max(w.high for w in wanted))):
                row_id = ids[int(tree.rows[tree.first[node] + at])].as_py()
                if row_id != own_id:
                    for w in wanted:
                        w.offer(int(scores[at]), row_id)


def _search_all(rows: DataFrame, anchors: pa.Table, windows: list[list[tuple[int, int]]], k: int, same_label: bool) -> DataFrame:
    """``anchor`` and ``window`` (places in the lists), ``id`` and ``score`` of each task's best rows."""
    width = max(1, int(np.asarray(anchors["vector"].combine_chunks().value_lengths()).max(initial=0)))
    shared = rows.sparkSession.sparkContext.broadcast((dense(anchors["vector"].combine_chunks(), width), anchors["label"].to_pylist(), anchors["id"].to_pylist(), windows))
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points, labels, own_ids, windows = shared.value
        wanted, id_arrow = [[Wanted(low, high, k) for low, high in w] for w in windows], None
        for batch in batches:
            id_arrow = batch.column("id").type
            if not batch.num_rows:
                continue
            vectors = dense(batch.column("vector"), points.shape[1])
            here = np.pad(points, ((0, 0), (0, vectors.shape[1] - points.shape[1])))
            if np.abs(vectors).max(initial=1) * float(np.abs(here).max(initial=1)) * vectors.shape[1] < 2**53:
                vectors, here = vectors.astype(np.float64), here.astype(np.float64)  # sums stay exact, and are faster
            names = batch.column("label").dictionary_encode()
            tree = packed_tree(vectors, np.asarray(names.indices))
            place = {name: i for i, name in enumerate(names.dictionary.to_pylist())}
            packed = vectors[tree.rows]
            for start in range(0, len(here), 1000):
                up, down = np.maximum(here[start : start + 1000], 0), np.minimum(here[start : start + 1000], 0)
                highest = (up @ tree.high.T + down @ tree.low.T).tolist()
                lowest = (up @ tree.low.T + down @ tree.high.T).tolist()
                for i, (lows, highs) in enumerate(zip(lowest, highest), start):
                    if wanted[i]:
                        mine = place.get(labels[i], -1)
                        nodes = [n for n in tree.top if (tree.label[n] == mine) == same_label]
                        search(tree, nodes, lows, highs, here[i], packed, wanted[i], batch.column("id"), own_ids[i])
        found = [(a, w, i, -s) for a, of_anchor in enumerate(wanted) for w, one in enumerate(of_anchor) for s, _, i in one.best]
        if found:
            numbers, places, ids, scores = zip(*found)
            yield pa.record_batch({"anchor": pa.array(numbers, pa.int32()), "window": pa.array(places, pa.int32()), "id": pa.array(ids, id_arrow), "score": pa.array(scores, pa.int64())})

    best = rows.mapInArrow(run, f"anchor int, window int, id {id_type}, score bigint")
    in_order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return best.withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") <= k)


def whole_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` in whole numbers, floor(scale * x), of the rows that can take part."""
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (
        vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
        .filter(F.col("label").isNotNull() & F.col("vector").isNotNull())
        .filter(F.forall("vector", lambda x: F.coalesce(usable(x), F.lit(False))))
        .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95,
    scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    A score is the inner product with the anchor, in whole numbers after scaling. An anchor's
    positives are its highest-scoring other rows of the same label. For each, the highest-scoring rows
    of other labels are returned whose score is ``low_percent`` to ``high_percent`` of the positive's;
    equal scores go by smaller id. So positives with a negative score have none, and pairs with
    fewer matches have fewer rows.

    ``is_anchor`` is a condition on ``id_col``. Rows with a null label or vector, or with a null or
    non-finite component, take no part. A shorter vector counts as filled up with zeros. Rows with an
    anchor's own id are that anchor, never its match; of repeated anchor ids one row is taken. Rows
    with a null id can only be matches, and come last among equals. Empty tables give an empty
    result, and other columns are ignored. Anchors are searched in blocks of about
    ``ANCHORS_AT_ONCE``, each against all rows.
    """
    rows = written(whole_vectors(vectors, scale, id_col, vector_col, label_col), "vectors")
    total = rows.count()
    tiles = [F.col("label"), F.get("vector", F.lit(0)), F.get("vector", F.lit(1)), F.col("id")]
    rows = written(rows.repartitionByRange(math.ceil(total / ROWS_IN_TASK) or 1, *tiles).sortWithinPartitions(*tiles), "tiles")
    anchors = rows.withColumnRenamed("id", id_col).filter(is_anchor & F.col(id_col).isNotNull()).withColumnRenamed(id_col, "id")
    blocks = math.ceil(anchors.count() / ANCHORS_AT_ONCE) or 1
    id_type = rows.schema["id"].dataType.simpleString()
    columns = {"anchor_id": id_type, "positive_id": id_type, "rank": "int", "negative_id": id_type, "positive_score": "bigint", "negative_score": "bigint"}
    result = rows.filter(F.lit(False)).select(*[F.lit(None).cast(t).alias(c) for c, t in columns.items()])
    for block in range(blocks):
        mine = anchors.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        mine = mine.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("one")).select("id", "one.label", "one.vector").toArrow()
        if not mine.num_rows:
            continue
        found = _search_all(rows, mine, [[(-ANY, ANY)]] * mine.num_rows, positives, same_label=True)
        windows: list[list[tuple[int, int]]] = [[] for _ in range(mine.num_rows)]
        pairs = []  # at most the number of anchors in a block times their positives
        for anchor, row_id, score in found.select("anchor", "id", "score").collect():
            low, high = -(-low_percent * score // 100), high_percent * score // 100
            if low <= high:
                pairs.append((anchor, len(windows[anchor]), mine["id"][anchor].as_py(), row_id, score))
                windows[anchor].append((low, high))
        if pairs:
            id_arrow, long = mine["id"].type, pa.int64()
            names, types = ["anchor", "window", "anchor_id", "positive_id", "positive_score"], [pa.int32(), pa.int32(), id_arrow, id_arrow, long]
            known = vectors.sparkSession.createDataFrame(pa.table([pa.array(c, t) for c, t in zip(zip(*pairs), types)], names))
            near = _search_all(rows, mine, windows, negatives, same_label=False).join(F.broadcast(known), ["anchor", "window"])
            result = result.unionByName(near.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).select(*result.columns))
    return result
