"""Ranked keyword search with clustered posting lists.

Every document is reduced once to the query terms it holds. Each task then lays its documents out
in shards. In a shard, the posting list of a term is cut into blocks of similar documents, and each
block keeps, for every term, the highest impact among its documents. A block whose maxima cannot
reach a query's weakest result so far is skipped; as the maxima are exact bounds, the result equals
scoring every document.

A term weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))`` and its impact on a document grows with its
count there, and falls with the document's length. Impacts and scores are whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.storage import written

BLOCK = 64  # documents of a posting list that share a summary
CELLS = 16_000_000  # documents times terms of a shard, which bounds its memory
TERMS_AT_ONCE = 100_000  # query terms, with repeats, answered in one pass over the documents
BYTES_AT_ONCE = 1 << 22

_in_word = np.zeros(256, dtype=bool)
_in_word[np.r_[48:58, 65:91, 97:123, 128:256]] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


def terms_of(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Terms of many texts in order, in pieces of bounded size: the row of each, and the term.

    A term is a maximal run of ASCII letters, digits and characters beyond ASCII, with A-Z in lower
    case. A null text has none.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at, last = int(offsets[0]), int(offsets[-1])
    while at < last:
        end = min(at + BYTES_AT_ONCE, last)
        while end < last and _in_word[data[end]]:  # a piece ends between terms
            gap = np.flatnonzero(~_in_word[data[end : end + BYTES_AT_ONCE]])
            end = end + int(gap[0]) if len(gap) else min(end + BYTES_AT_ONCE, last)
        inside = _in_word[data[at:end]]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        cuts = np.unique(offsets[(offsets > at) & (offsets < end)]) - at  # neighbouring texts do not share a term
        opens[cuts] |= inside[cuts]
        closes[cuts - 1] |= inside[cuts - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
        letters = _lower[data[at:end][inside]]
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
        yield np.searchsorted(offsets, at + starts, "right") - 1, words
        at = end


def query_terms(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Columns ``item`` and ``term``: the distinct terms of each item."""
    id_type = items.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in terms_of(batch.column("text")):
                yield pa.record_batch({"item": batch.column("item").take(pa.array(rows)), "term": words.cast(pa.binary())})

    plain = items.select(F.col(id_col).alias("item"), F.col(text_col).alias("text"))
    return plain.mapInArrow(run, f"item {id_type}, term binary").distinct()


def _matched(docs: DataFrame, vocabulary: pa.Array, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``length`` in terms, and the places in the vocabulary (``terms``) that occur, with ``counts``."""
    known, size = docs.sparkSession.sparkContext.broadcast(vocabulary), len(vocabulary)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            lengths, keys = np.zeros(n, dtype=np.int64), [np.zeros(0, dtype=np.int64)]
            for rows, words in terms_of(batch.column("text")):
                lengths += np.bincount(rows, minlength=n)
                places = pc.index_in(words, value_set=known.value)
                found = np.asarray(places.is_valid())
                keys.append(rows[found] * size + np.asarray(places.fill_null(0))[found])
            held, counts = np.unique(np.concatenate(keys), return_counts=True)
            starts = pa.array(np.searchsorted(held, np.arange(n + 1) * size).astype(np.int32))
            yield pa.record_batch({
                "id": batch.column("id"),
                "length": lengths,
                "terms": pa.ListArray.from_arrays(starts, pa.array((held % size).astype(np.int32))),
                "counts": pa.ListArray.from_arrays(starts, pa.array(counts.astype(np.int64))),
            }).filter(pa.array(lengths > 0))

    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return plain.mapInArrow(run, f"id {id_type}, length bigint, terms array<int>, counts array<bigint>")


class Ranking:
    """The best ``k`` documents of each query so far, higher scores first and ties by smaller id."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.best: list[list[tuple]] = [[] for _ in range(n_queries)]
        self.enough = np.ones(n_queries, dtype=np.int64)  # a score below this cannot enter

    def offer(self, query: int, scores: np.ndarray, rows: np.ndarray, ids: pa.Array) -> None:
        good = scores >= self.enough[query]
        new = [(-s, i is None, i) for s, i in zip(scores[good].tolist(), ids.take(pa.array(rows[good])).to_pylist())]
        if new:
            best = self.best[query] = heapq.nsmallest(self.k, self.best[query] + new, key=lambda x: x[: 2 + (not x[1])])
            if len(best) == self.k:
                self.enough[query] = -best[-1][0]


def similar_blocks(rows: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A posting list with similar documents side by side, and where its blocks start.

    Evenly spaced documents serve as centres, and each document joins the most similar one."""
    if len(rows) <= BLOCK:
        return rows, np.zeros(1, dtype=np.int64)
    mine = sketches[rows]
    nearest = np.argmax(mine @ mine[:: BLOCK].T, axis=1)
    order = np.argsort(nearest, kind="stable")
    first = np.searchsorted(nearest[order], nearest[order])  # where the cluster of each begins
    return rows[order], np.flatnonzero((np.arange(len(rows)) - first) % BLOCK == 0)


def search_shard(impacts: np.ndarray, weights: np.ndarray, queries: np.ndarray, ids: pa.Array, ranking: Ranking) -> int:
    """Offer a shard's documents to the ranking; returns how many scores were computed.

    ``impacts`` has a row per document and a column per term, rarest terms first; ``queries`` marks
    the terms of each query. A document is judged in the list of its rarest query term, so a block
    is summarised over that term and commoner ones only.
    """
    directions = np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.float32), (impacts.shape[1], 16))
    sketches = (impacts * weights.astype(np.float32)) @ directions
    sketches /= np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)
    most = impacts.max(axis=0, initial=0) * weights.astype(np.float64)
    wanted = [np.flatnonzero(q) for q in queries]
    seen = np.zeros((len(queries), len(impacts)), dtype=bool)
    scored = 0
    for term in np.flatnonzero(queries.any(axis=0) & (most > 0)):
        asking = np.flatnonzero(queries[:, term])
        later = queries[asking, term:]
        asking = asking[later @ most[term:] >= ranking.enough[asking]]
        if not len(asking):
            continue
        rows, starts = similar_blocks(np.flatnonzero(impacts[:, term]), sketches)
        columns = term + np.flatnonzero(queries[asking, term:].any(axis=0))
        summaries = np.maximum.reduceat(impacts[np.ix_(rows, columns)], starts, axis=0) * weights[columns].astype(np.float64)
        bounds = queries[np.ix_(asking, columns)].astype(np.float64) @ summaries.T
        block = np.searchsorted(starts, np.arange(len(rows)), "right") - 1
        for query, bound in zip(asking, bounds):
            left = rows[(bound >= ranking.enough[query])[block]]
            left = left[~seen[query, left]]
            if len(left):
                seen[query, left] = True
                scored += len(left)
                mine = wanted[query]
                ranking.offer(query, impacts[np.ix_(left, mine)].astype(np.int64) @ weights[mine], left, ids)
    return scored


def _answer(docs: DataFrame, asked: pa.Table, k: int, id_col: str, text_col: str) -> DataFrame:
    """``query`` (a place in the list of items), ``id`` and ``score`` of each task's best documents."""
    context = docs.sparkSession.sparkContext
    vocabulary = asked["term"].combine_chunks().unique().cast(pa.large_binary())
    vectors = written(_matched(docs, vocabulary, id_col, text_col), "term-vectors")
    n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the vocabulary
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], dtype=np.int64)
    order = np.argsort(-weights, kind="stable")
    place = np.argsort(order)
    items = asked["item"].combine_chunks().dictionary_encode(null_encoding="encode")
    queries = np.zeros((len(items.dictionary), len(vocabulary)), dtype=bool)
    queries[np.asarray(items.indices), place[np.asarray(pc.index_in(asked["term"].cast(pa.large_binary()), value_set=vocabulary))]] = True
    shared = context.broadcast((weights[order], place, queries))
    id_type = vectors.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, place, queries = shared.value
        ranking, at_once, id_arrow = Ranking(len(queries), k), max(1, CELLS // len(weights)), None
        for batch in batches:
            id_arrow = batch.column("id").type
            for first in range(0, batch.num_rows, at_once):
                part = batch.slice(first, at_once)
                length = np.asarray(part.column("length"))
                damping = 10 + (90 * length * n_docs) // n_terms
                terms, counts = part.column("terms"), np.asarray(part.column("counts").flatten())
                rows = np.repeat(np.arange(part.num_rows), np.asarray(terms.value_lengths()))
                impacts = np.zeros((part.num_rows, len(weights)), dtype=np.int32)
                impacts[rows, place[np.asarray(terms.flatten())]] = (1_000_000_000 * counts) // (1000 * counts + 8 * damping[rows])
                search_shard(impacts, weights, queries, part.column("id"), ranking)
        found = [(q, i, -s) for q, best in enumerate(ranking.best) for s, _, i in best]
        if found:
            numbers, ids, scores = zip(*found)
            yield pa.record_batch({"query": pa.array(numbers, pa.int32()), "id": pa.array(ids, id_arrow), "score": pa.array(scores, pa.int64())})

    names = docs.sparkSession.createDataFrame(pa.table({"query": pa.array(range(len(items.dictionary)), pa.int32()), "item": items.dictionary}))
    best = vectors.mapInArrow(run, f"query int, id {id_type}, score bigint")
    return best.join(F.broadcast(names), "query").drop("query")  # as many names as items in this pass


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: ``item_col``, ``rank``, ``id_col``, ``score``.

    Equal scores rank by smaller id, null ids last; only scores above 0 count, so an item may have
    fewer than ``k`` rows or none. Null and empty texts hold no term. Rows that repeat a document's id
    are documents of their own; rows that repeat an item's id are one item with the terms of all.
    Empty tables give an empty result, and other columns are ignored. Items are answered in passes
    of about ``TERMS_AT_ONCE`` terms, so what a pass sends to the tasks does not grow with their number.
    """
    asked = written(query_terms(items, item_col, item_text_col), "query-terms")
    passes = max(1, math.ceil(asked.count() / TERMS_AT_ONCE))
    found = None
    for number in range(passes):
        mine = asked.filter(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).toArrow()
        if mine.num_rows:
            answer = _answer(docs, mine, k, id_col, text_col)
            found = answer if found is None else found.unionByName(answer)
    if found is None:
        found = docs.join(items.select(F.col(item_col).alias("item")), F.lit(False)).select("item", F.col(id_col).alias("id"), F.lit(0).cast("long").alias("score"))
    in_order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
