"""Log-probabilities of texts under prediction by partial matching (PPM), learned from the corpus.

The model is a trie over byte contexts of up to four bytes: how often each byte, or the end of the
text, followed each context. A byte not seen after the longest context escapes to the next shorter
one. The escape is as likely as the number of different bytes seen there, and bytes that the longer
context has seen are excluded below. So the probabilities of all possible texts sum to one.

The trie is a distributed table and is never gathered in one place. Each chunk of neighbouring texts
asks for the contexts and words that it holds, once each, and scores its texts by the answer.
A plain word model is scored beside it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.storage import shared_folder, written
from tillbook.llm.words import hashed_texts

ORDER = 4  # bytes of the longest context
CHUNK_BYTES = 5 << 22
BYTES_AT_ONCE = 1 << 21
START, END = 0xFE, 0xFF  # bytes that UTF-8 never uses
SYMBOLS = 255  # every byte but START
WORD = 1 << 61  # marks keys of words; contexts with their byte stay below 2**40
LAST_WORD = WORD  # the key of the end of a text, taken as a word

_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


def _coded(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For pieces of bounded size: each byte with the ``ORDER`` bytes before it in one number, and
    the row it belongs to. Every text ends with ``END`` and is preceded by ``START``."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    gap = ORDER + 1
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BYTES_AT_ONCE, "right")) - 1)
        last = min(last, first + BYTES_AT_ONCE // gap)  # many empty texts
        lengths = np.diff(offsets[first : last + 1])
        for at in range(int(offsets[first]), max(int(offsets[last]), int(offsets[first]) + 1), BYTES_AT_ONCE):
            if last == first + 1 and lengths[0] > BYTES_AT_ONCE:  # a long text, piece by piece
                end = min(at + BYTES_AT_ONCE, int(offsets[last]))
                before = data[max(at - ORDER, int(offsets[first])) : at]
                padding = np.full(ORDER - len(before), START, dtype=np.uint8)
                closing = np.full(int(end == offsets[last]), END, dtype=np.uint8)
                laid = np.concatenate([padding, _lower[before], _lower[data[at:end]], closing])
                rows = np.full(len(laid) - ORDER, first)
            else:
                row = np.repeat(np.arange(last - first, dtype=np.int32), lengths)
                laid = np.full(int(lengths.sum()) + gap * (last - first), START, dtype=np.uint8)
                laid[np.arange(len(row)) + gap * row + ORDER] = _lower[data[offsets[first] : offsets[last]]]
                laid[np.cumsum(lengths + gap) - 1] = END
                rows = np.repeat(np.arange(first, last, dtype=np.int32), lengths + gap)[ORDER:]
            pairs = laid[:-1].astype(np.uint16) << np.uint16(8) | laid[1:]
            fours = pairs[1:-2].astype(np.uint32) << np.uint32(16) | pairs[3:]
            codes = laid[:-ORDER].astype(np.int64) << 32 | fours
            told = laid[ORDER:] != START
            yield codes[told], rows[told]
            if last > first + 1:
                break
        first = last


def _worded(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For pieces of bounded size: the key of each word and of each text's end, and its row."""
    held, size, first = [], 0, 0
    for row, hashes in enumerate(hashed_texts(texts, lower=True)):
        held.append(np.append((hashes >> np.uint64(3)).astype(np.int64) | WORD, LAST_WORD))
        size += len(held[-1])
        if size > BYTES_AT_ONCE or row == len(texts) - 1:
            yield np.concatenate(held), np.repeat(np.arange(first, row + 1), [len(x) for x in held])
            held, size, first = [], 0, row + 1


def _counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _keys_of_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys in each chunk of texts, with how often each occurs in texts to learn from. A key comes
    once for each run of rows of the same chunk."""
    now, keys, counts = None, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    told = lambda: pa.record_batch({"chunk": np.full(len(keys), now), "key": keys, "learned": counts})
    for batch in batches:
        chunks = np.asarray(batch.column("chunk"))
        cuts = [0, *(np.flatnonzero(np.diff(chunks)) + 1).tolist(), len(chunks)]
        for first, last in zip(cuts, cuts[1:]):
            if first == last:
                continue
            if chunks[first] != now:
                if now is not None:
                    yield told()
                now, keys, counts = chunks[first], keys[:0], counts[:0]
            part = batch.slice(first, last - first)
            learn = np.asarray(part.column("learn"), dtype=np.int64)
            for found, rows in chain(_coded(part.column("text")), _worded(part.column("text"))):
                marked, n = np.unique((found << 1) | learn[rows], return_counts=True)  # the last bit tells what to learn from
                keys, counts = _counted(np.concatenate([keys, marked >> 1]), np.concatenate([counts, n * (marked & 1)]))
    if now is not None:
        yield told()


def _shorter(node: Column) -> Column:
    """A trie node without its oldest byte. A node is the bytes from the oldest on, behind a leading 1."""
    out = F
    for size in range(1, ORDER + 2):
        cut = 1 << 8 * (size - 1)
        out = out.when(node < F.lit(1 << 8 * (size + 1)), node.bitwiseAND(F.lit(cut - 1)).bitwiseOR(F.lit(cut)))
    return out


def byte_log_probabilities(codes: DataFrame) -> DataFrame:
    """``key`` and ``value``, the log10 probability of its last byte after the bytes before it, for
    rows (``key``, ``learned``): distinct runs of ``ORDER`` + 1 bytes and how often they were learned.
    """
    top = 1 << 8 * (ORDER + 1)
    context = lambda node: F.shiftrightunsigned(node, 8)
    levels = F.array(*[F.col("key").bitwiseAND(F.lit((1 << 8 * n) - 1)).bitwiseOR(F.lit(1 << 8 * n)) for n in range(1, ORDER + 2)])
    learned = codes.filter("learned > 0").select(F.explode(levels).alias("node"), "learned")
    nodes = written(learned.groupBy("node").agg(F.sum("learned").alias("n")), "trie")
    contexts = nodes.groupBy(context(F.col("node")).alias("context")).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    # Escaping from a context, the bytes it has seen no longer count in the shorter one.
    excluded = (
        nodes.filter(F.col("node") >= F.lit(1 << 16))
        .select(context(F.col("node")).alias("context"), _shorter(F.col("node")).alias("node"))
        .join(nodes, "node")
        .groupBy("context")
        .agg(F.sum("n").alias("excluded"))
    )
    contexts = written(contexts.join(excluded, "context", "left"), "contexts")

    waiting = codes.select("key", F.col("key").bitwiseOR(F.lit(top)).alias("node"), F.lit(0.0).alias("escapes"), F.lit(0).cast("long").alias("gone"), F.lit(0).cast("long").alias("gone_kinds"))
    found = []
    for order in range(ORDER, -1, -1):
        # total and kinds are null where the context was never seen: then nothing is paid for leaving it.
        here = (
            waiting.withColumn("context", context(F.col("node")))
            .join(contexts, "context", "left")
            .join(nodes, "node", "left")
            .withColumn("kinds_left", F.col("kinds") - F.col("gone_kinds"))
            .withColumn("all_left", F.col("total") - F.col("gone") + F.col("kinds_left"))
        )
        here = written(here, "waiting") if order < ORDER else here
        found.append(here.filter("n is not null").select("key", (F.col("escapes") + F.log10(F.col("n") / F.col("all_left"))).alias("value")))
        escape = F.when(F.col("all_left") > 0, F.log10(F.col("kinds_left") / F.col("all_left"))).otherwise(0.0)
        waiting = here.filter("n is null").select(
            "key",
            _shorter(F.col("node")).alias("node"),
            (F.col("escapes") + escape).alias("escapes"),
            F.coalesce("excluded", F.lit(0)).alias("gone"),
            F.coalesce("kinds", F.lit(0)).alias("gone_kinds"),
        )
    found.append(waiting.select("key", (F.col("escapes") - F.log10(F.lit(SYMBOLS) - F.col("gone_kinds"))).alias("value")))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


class Places:
    """Finds the places of keys in a list of distinct keys, for many keys at once."""

    def __init__(self, keys: np.ndarray):
        bits = max(4, int(2 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.slots = np.full(1 << bits, -1, dtype=np.int64)  # the key in each slot, and its place
        self.places = np.zeros(1 << bits, dtype=np.int32)
        left, at = np.arange(len(keys), dtype=np.int32), self._home(keys)
        while len(left):
            free = self.slots[at] < 0
            self.slots[at[free]] = keys[left[free]]  # of several, one stays
            mine = self.slots[at] == keys[left]
            self.places[at[mine]] = left[mine]
            left, at = left[~mine], (at[~mine] + 1) & self.mask

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; every key must be in the list."""
        at = self._home(keys)
        off = np.flatnonzero(self.slots[at] != keys)
        while len(off):
            at[off] = (at[off] + 1) & self.mask
            off = off[self.slots[at[off]] != keys[off]]
        return self.places[at]


def _score_chunk(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Token counts and both scores of each text of a chunk."""
    keys, values, known = (np.asarray(answers[c]) for c in ("key", "value", "known"))
    n, column = texts.num_rows, pa.concat_arrays(texts["text"].chunks) if texts.num_rows else pa.array([], pa.string())
    for_word = keys >= WORD
    summed = lambda rows, values: np.bincount(rows, weights=values, minlength=n)
    score, base, tokens, n_known = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
    places, values_here = Places(keys[~for_word]), values[~for_word]
    for codes, rows in _coded(column):
        score += summed(rows, values_here[places.of(codes)])
    places, values_here, known = Places(keys[for_word]), values[for_word], known[for_word]
    for words, rows in _worded(column):
        found = places.of(words)
        base += summed(rows, values_here[found])
        n_known += summed(rows, known[found])
        tokens += np.bincount(rows, minlength=n)
    whole = lambda x: x.astype(np.int64)
    return pa.table({"id": texts["id"], "n_tokens": whole(tokens), "n_known": whole(n_known), "base_score": base, "score": score})


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` per row.

    Both models learn from all rows where ``learn`` holds (null: not) and score every whole text with
    A-Z in lower case. ``score`` is the log10 probability of the text under the byte model.
    ``base_score`` adds log10((c + 0.1) / (N + 0.1 * (V + 1))) over the words and one end: c is how
    often the word was learned, N (``train_tokens``) all learned words and ends, V the different ones;
    ``n_known`` counts those with c above 0. Words are told apart by 61-bit hashes.

    A null text counts as empty and still has its end. Repeated rows and ids are scored one by one, each
    learned from as often as it stands there. With nothing to learn from, every byte is equally likely.
    An empty table gives an empty result, and other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    numbered = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn"), F.monotonically_increasing_id().alias("row"),
    )
    copy = shared_folder(docs.sparkSession, "texts")
    numbered.write.option("compression", "zstd").parquet(copy)
    texts = docs.sparkSession.read.schema(numbered.schema).parquet(copy)
    rows, size = texts.agg(F.count("*"), F.sum(F.octet_length("text") + F.lit(ORDER))).first()
    # Neighbouring rows make a chunk: a row's number holds its partition, and from there its place.
    in_chunk = max(1, rows * CHUNK_BYTES // (size or 1))
    place = F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    chunk = F.shiftright("row", 33) * F.lit(1 << 33) + F.floor(place / F.lit(in_chunk))
    texts = texts.withColumn("chunk", chunk).drop("row")
    asked = written(texts.mapInArrow(_keys_of_chunks, "chunk bigint, key bigint, learned bigint"), "asked")
    keys = written(asked.groupBy("key").agg(F.sum("learned").alias("learned")), "keys")
    words, codes = keys.filter(F.col("key") >= WORD), keys.filter(F.col("key") < WORD)
    n, v = words.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(F.col("learned") > 0)).first()
    word_value = F.log10((F.col("learned") + F.lit(0.1)) / F.lit(n + 0.1 * (v + 1)))
    answers = words.select("key", word_value.alias("value"), (F.col("learned") > 0).alias("known")).unionByName(
        byte_log_probabilities(codes).withColumn("known", F.lit(True))
    )
    answered = asked.select("chunk", "key").join(answers, "key")
    scored = (
        texts.groupBy("chunk")
        .cogroup(answered.groupBy("chunk"))
        .applyInArrow(_score_chunk, f"id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double")
    )
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")
