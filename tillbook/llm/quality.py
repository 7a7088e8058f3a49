"""Text quality from compressed size.

One zstandard dictionary is built from good labelled texts and one from bad ones. A text that
compresses better with the good dictionary reads like the good texts: the difference of the
two compressed sizes, by the text's length, becomes a probability. Texts are compressed in
blocks that each start from the dictionary alone, since a long text would soon be its own
dictionary and show no difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.llm.calibration import fitted_logistic, probability, training_texts

DICTIONARY_BYTES = 1 << 18
TRAINING_ROWS = 6_000
BLOCK_BYTES = 4_096


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    curve: tuple[float, float, float, float]


def _blocks(text: bytes) -> list[bytes]:
    return [text[at : at + BLOCK_BYTES] for at in range(0, len(text), BLOCK_BYTES)]


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where there are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[:DICTIONARY_BYTES]


class SizeDifference:
    """(size with the bad dictionary - size with the good one) / length of a text."""

    def __init__(self, good: bytes, bad: bytes):
        self.compressors = []
        for content in (good, bad):
            known = zstandard.ZstdCompressionDict(content) if content else None
            if known:
                known.precompute_compress(level=3)
            options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
            self.compressors.append(zstandard.ZstdCompressor(level=3, dict_data=known, **options))

    def __call__(self, text: bytes) -> float:
        with_good, with_bad = (sum(len(c.compress(block)) for block in _blocks(text)) for c in self.compressors)
        return (with_bad - with_good) / (len(text) + 1)


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS, **columns: str) -> QualityModel:
    """Learn from ``labels`` (id, quality: 1 good, 0 bad) on at most ``most`` labelled rows.

    Half of the rows build the dictionaries, half fit the curve, so the curve is fitted to texts
    that the dictionaries do not hold. The first half travels to the driver, which trains the
    dictionaries on all blocks of its texts.
    """
    rows = training_texts(docs, labels, "quality", most, **columns)
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    sample = rows.filter(half == 0).orderBy(F.xxhash64("text"), "text").toPandas()
    blocks: dict[int, list[bytes]] = {0: [], 1: []}
    for text, label in zip(sample["text"], sample["label"], strict=True):
        blocks[label] += _blocks(text.encode())
    good, bad = _dictionary(blocks[1]), _dictionary(blocks[0])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        difference = SizeDifference(good, bad)
        for batch in batches:
            x = [difference(t.as_py()) for t in batch.column(0).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.float64()), batch.column(1)], names=["x", "label"])

    rest = rows.filter(half == 1).mapInArrow(compare, "x double, label int").orderBy("x", "label").toPandas()
    return QualityModel(good, bad, fitted_logistic(rest["x"].to_numpy(), rest["label"].to_numpy(dtype=float)))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``score`` (0 to 1, higher: likelier good) of each row, from its whole text.

    Null and empty texts have no difference in size and get the score of that. Repeated rows are
    scored alike; other columns are ignored.
    """
    schema = T.StructType([docs.schema[id_col], T.StructField("score", T.DoubleType(), False)])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        difference = SizeDifference(shared.value.good, shared.value.bad)
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            x = np.array([difference(t.as_py() or b"") for t in texts], dtype=float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(probability(x, shared.value.curve))], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(score, schema)
