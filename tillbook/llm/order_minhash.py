"""Order MinHash fingerprints.

Each k-mer of words is numbered by its occurrence in the text, so repetitions count. For each of
a fingerprint's positions, a hash function of its own picks the few smallest numbered k-mers;
these are put in the order in which they stand in the text, and hashed together. Two texts agree
in a position if they share those k-mers in the same order, so the fraction of agreeing
positions falls with each edit and with each move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.llm.storage import written
from tillbook.llm.words import hashed_texts, run_hashes, scrambled

WORDS, PICKED, POSITIONS = 2, 2, 48
CELLS_AT_ONCE = 1 << 20

_odd = scrambled(np.arange(1, 4097, dtype=np.uint64)) | np.uint64(1)


def fingerprint(words: np.ndarray, k: int = WORDS, picked: int = PICKED, positions: int = POSITIONS) -> str:
    """Fingerprint of a text's word hashes: four hexadecimal digits for each position.

    A text of fewer than ``k`` words has one k-mer, all its words; one without words has the
    fingerprint of zeros.
    """
    if not len(words):
        return "0000" * positions
    grams = run_hashes(words, min(k, len(words)))
    order = np.argsort(grams, kind="stable")
    in_order = grams[order]
    first = np.flatnonzero(np.r_[True, in_order[1:] != in_order[:-1]])
    occurrence = np.empty(len(grams), dtype=np.uint64)
    occurrence[order] = np.arange(len(grams)) - np.repeat(first, np.diff(np.r_[first, len(grams)]))
    numbered = scrambled(grams + occurrence * np.uint64(0xD6E8FEB86659FD93))
    chosen = []
    step = max(1, CELLS_AT_ONCE // len(grams))
    for i in range(0, positions, step):
        values = numbered[None, :] * _odd[i : min(i + step, positions), None]
        rows, smallest = np.arange(len(values)), []
        for _ in range(min(picked, len(grams))):
            at = values.argmin(axis=1)
            smallest.append(at)
            values[rows, at] = np.iinfo(np.uint64).max
        chosen.append(np.sort(np.column_stack(smallest), axis=1))
    places = np.concatenate(chosen)
    together = np.zeros(positions, dtype=np.uint64)
    for column in places.T:
        together = scrambled(together * np.uint64(31) + numbered[column])
    return (together >> np.uint64(48)).astype(">u2").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Fraction of the positions in which two fingerprints agree."""
    return sum(a[i : i + 4] == b[i : i + 4] for i in range(0, len(a), 4)) / (len(a) // 4)


def with_tail_of_next(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of the ``following`` one."""
    cut = len(text) // 3
    return text[: len(text) - cut] + following[:cut]


_RESULT = T.StructType().add("n_chars", "long").add("edited_sha256", "string").add("fingerprint", "string").add("edited_fingerprint", "string").add("near_edited", "double").add("near_next", "double")


def _compared(pairs: Iterator[tuple], texts_at_once: int = 256) -> Iterator[list[tuple]]:
    """Results for (id, text, next text) rows."""

    rows: list[tuple] = []

    def results() -> list[tuple]:
        edited = [with_tail_of_next(text, following) for _, text, following in rows]
        texts = list({*edited, *(text for row in rows for text in row[1:])})
        of = dict(zip(texts, map(fingerprint, hashed_texts(pa.array(texts, pa.string()))), strict=True))
        return [
            (i, len(t), hashlib.sha256(e.encode()).hexdigest(), of[t], of[e], likeness(of[t], of[e]), likeness(of[t], of[n]))
            for (i, t, n), e in zip(rows, edited, strict=True)
        ]

    for pair in pairs:
        rows.append(pair)
        if len(rows) == texts_at_once:
            yield results()
            rows = []
    if rows:
        yield results()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i, text in zip(batch.column(0), batch.column(1), strict=True):
            yield i.as_py(), text.as_py() or ""


def _successive(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(id, text, next text) for neighbours in a stream."""
    previous = None
    for i, text in rows:
        if previous is not None:
            yield *previous, text
        previous = i, text


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and an edited form of it, and compare.

    The edited text takes the place of its last third from the start of the next text, in
    descending order of id (null ids last, equal ids by text); the last text's next is the
    first. Returns id, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (likeness to the edited and to the next text). A null text
    counts as empty. Other columns are ignored.

    Texts are sorted over ranges of ids and compared as they stream by, so no task holds a range.
    The first and last text of each range meet their neighbours in a second, small step.
    """
    id_field = T.StructField(id_col, docs.schema[id_col].dataType)
    schema = T.StructType([id_field, *_RESULT.fields, T.StructField("text", T.StringType()), T.StructField("place", T.LongType())])
    arrow = to_arrow_schema(schema)

    def emitted(found: list[tuple], texts: list[str | None], places: list[int | None]) -> pa.RecordBatch:
        columns = [*zip(*found, strict=True), texts, places]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges: list[tuple] = []

        def watched() -> Iterator[tuple]:
            for row in _rows(batches):
                edges[1 if edges else 0 :] = [row]
                yield row

        for found in _compared(_successive(watched())):
            yield emitted(found, [None] * len(found), [None] * len(found))
        part = TaskContext.get().partitionId()
        if edges:
            edges = [edges[0], edges[-1]]
            yield emitted([(i, *[None] * 6) for i, _ in edges], [t for _, t in edges], [2 * part, 2 * part + 1])

    def join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs() -> Iterator[tuple]:
            for place, (i, text, following) in enumerate(_successive(closed())):
                if place % 2:  # the last text of one range, and the first of the next
                    yield i, text, following

        def closed() -> Iterator[tuple]:
            first = None
            for row in _rows(batches):
                first = first or row
                yield row
            if first:
                yield first

        for found in _compared(pairs()):
            yield emitted(found, [None] * len(found), [None] * len(found))

    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order = [F.col(id_col).desc_nulls_last(), F.xxhash64("text")]
    ranges = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    compared = written(ranges.mapInArrow(compare, schema), "fingerprints")
    edges = compared.filter("place is not null").select(id_col, "text", "place").repartition(1).sortWithinPartitions("place")
    inner = compared.filter("place is null")
    return inner.unionByName(edges.mapInArrow(join_edges, schema)).drop("text", "place")
