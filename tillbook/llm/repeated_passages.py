"""Removing passages that stand earlier in the corpus, word by word.

A window is a number of consecutive words. A first pass counts an anchor of each window, the
run of words in it with the smallest hash, in a count-min sketch for each partition; the merged
sketch never underestimates how often a window occurs, so no repeated window is missed. A second
pass groups only the windows estimated repeated, exactly, and finds where each stands first.
Windows estimated repeated that do not stand first are then cut from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.llm.words import hashed_texts, run_hashes, scrambled

DEPTH = 2
SHARD_CELLS = 1 << 22
MOST_CELLS = 1 << 29  # of each of the sketch's rows; at one bit a cell, 64 MB
_salts = (np.uint64(0x2545F4914F6CDD1D), np.uint64(0x9FB21C651E98DF25))


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of each window's anchor: of its runs of half the window's words, the
    leftmost with the smallest hash. Equal windows have equal anchors at equal distance, and
    neighbouring windows mostly share one, so there are far fewer anchors than windows."""
    run = window // 2 + 1
    values = run_hashes(words, run)
    if len(words) < window:
        return values[:0], np.zeros(0, dtype=np.int64)
    places = np.arange(len(values))
    covered, wanted = 1, window - run + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        right = values[step:] < values[:-step]
        values = np.where(right, values[step:], values[:-step])
        places = np.where(right, places[step:], places[:-step])
        covered += step
    return values, places


def sketch_cells(values: np.ndarray, cells: int) -> Iterator[np.ndarray]:
    """Cell of each value in each of the sketch's rows."""
    for salt in _salts[:DEPTH]:
        yield scrambled(values ^ salt) % np.uint64(cells)


def repeated_cells(docs: DataFrame, window: int, cells: int, text_col: str) -> np.ndarray:
    """For each row of the merged sketch, one bit for each cell that counts two or more.

    A partition sends the cells it counted, those counted more than once twice. They are merged
    shard by shard, so no task holds the whole sketch.
    """
    shard_cells = min(cells, SHARD_CELLS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, dtype=np.uint64)]
        for batch in batches:
            for words in hashed_texts(batch.column(0)):
                values, places = anchors(words, window)
                found.append(values[np.r_[True, places[1:] != places[:-1]]] if len(values) else values)
        values = np.concatenate(found)
        for depth, at in enumerate(sketch_cells(values, cells)):
            at.sort()
            third = np.r_[False, False, at[2:] == at[:-2]]  # a third count tells no more
            at = at[~third] if len(at) > 2 else at
            bounds = np.searchsorted(at, np.arange(0, cells + 1, shard_cells, dtype=np.uint64))
            for shard in np.flatnonzero(np.diff(bounds)):
                part = at[bounds[shard] : bounds[shard + 1]] - np.uint64(shard * shard_cells)
                row = [[depth], [int(shard)], [part.astype(np.uint32).tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(row[0], pa.int32()), pa.array(row[1], pa.int32()), pa.array(row[2], pa.binary())], names=["depth", "shard", "cells"])

    def merge(key: tuple, parts: pa.Table) -> pa.Table:
        counts = np.zeros(shard_cells, dtype=np.uint8)
        for part in parts.column("cells"):
            at = np.frombuffer(part.as_py(), dtype=np.uint32)
            again = np.r_[False, at[1:] == at[:-1]]
            for once in (at[~again], at[again]):
                counts[once] = np.minimum(counts[once] + 1, 2)
        return pa.table({"depth": [key[0]], "shard": [key[1]], "bits": pa.array([np.packbits(counts > 1).tobytes()], pa.binary())}, schema=merged)

    merged = pa.schema([("depth", pa.int32()), ("shard", pa.int32()), ("bits", pa.binary())])
    counted = docs.select(text_col).mapInArrow(count, "depth int, shard int, cells binary")
    bits = np.zeros((DEPTH, cells // 8), dtype=np.uint8)
    for row in counted.groupBy("depth", "shard").applyInArrow(merge, "depth int, shard int, bits binary").toLocalIterator():
        first = row["shard"] * shard_cells // 8
        bits[row["depth"], first : first + shard_cells // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def estimated_repeated(words: np.ndarray, window: int, bits: np.ndarray) -> np.ndarray:
    """Starts of the windows whose anchor the sketch has counted at least twice."""
    values, _ = anchors(words, window)
    repeated = np.ones(len(values), dtype=bool)
    for row, at in zip(bits, sketch_cells(values, bits.shape[1] * 8), strict=True):
        repeated &= (row[at >> np.uint64(3)] >> (7 - (at & np.uint64(7)).astype(np.uint8))) & 1 == 1
    return np.flatnonzero(repeated)


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text", most_cells: int = MOST_CELLS
) -> DataFrame:
    """Id, ``n_words``, ``n_removed`` and ``kept_text`` of each row.

    A word goes if a window covering it also starts earlier: in a row with a smaller id, or
    further up in the same row. Words stand between ASCII white space and are compared
    unchanged; kept words are joined by one space. Null and empty texts have no words. Ids order
    the corpus and should be unique: rows repeating an id count as copies of one document, of
    which none is earlier. Null ids come first, each text among them as a document of its own, in
    the order of a hash. Other columns are ignored.

    The sketch grows with the texts up to ``most_cells`` in each row, which bounds what is sent
    to the executors. Beyond that it passes on more windows; the result stays the same.
    """
    size, without_id = docs.agg(F.sum(F.octet_length(text_col)), F.count_if(F.col(id_col).isNull())).first()
    size = size or 0
    cells = int(min(most_cells, max(1 << 13, 1 << (size // 8).bit_length())))
    shared = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window, cells, text_col))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, words in enumerate(hashed_texts(batch.column(1))):
                if len(starts := estimated_repeated(words, window, shared.value)):
                    hashes, first = np.unique(run_hashes(words, window)[starts], return_index=True)
                    check = run_hashes(scrambled(words), window)[starts[first]].astype(np.uint32).view(np.int32)
                    found.append((hashes.view(np.int64), check, np.full(len(first), row), starts[first].astype(np.int32)))
            if found:
                hashes, check, rows, starts = map(np.concatenate, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(check), batch.column(0).take(pa.array(rows)), pa.array(starts)], names=["hash", "check", "key", "start"])

    id_type = docs.schema[id_col].dataType
    # The key orders the corpus and is never null: the id, with a hash of the text where ids are missing.
    own = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(0)
    key = F.struct(F.col(id_col).alias("id"), own.alias("own")) if without_id else F.col(id_col)
    texts = docs.select(key.alias("key"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    found = T.StructType().add("hash", "long").add("check", "integer").add("key", texts.schema["key"].dataType).add("start", "integer")
    firsts = (
        texts.mapInArrow(windows, found)
        .groupBy("hash", "check")
        .agg(F.min("key").alias("key"), F.min_by("start", "key").alias("start"))
        .select("key", "start")
        .repartition("key")
        .groupBy("key")
        .agg(F.collect_list("start").alias("firsts"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, firsts, words in zip(batch.column(1), batch.column(2), hashed_texts(batch.column(1)), strict=True):
                plain = (text.as_py() or "").encode().split()
                removed = np.zeros(len(words) + 1, dtype=np.int64)
                starts = estimated_repeated(words, window, shared.value)
                if firsts.is_valid:
                    starts = np.setdiff1d(starts, firsts.values.to_numpy())
                removed[starts] += 1
                removed[starts + window] -= 1
                keep = np.cumsum(removed[:-1]) == 0
                n_words.append(len(words))
                n_removed.append(len(words) - int(keep.sum()))
                kept.append(b" ".join(compress(plain, keep.tolist())).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())], names=result.names)

    result = T.StructType().add(id_col, id_type).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return texts.join(firsts, "key", "left").select("id", "text", "firsts").mapInArrow(cut, result)
