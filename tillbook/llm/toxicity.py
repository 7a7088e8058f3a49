"""Toxicity of texts whose writers disguise their words.

Disguises are undone with a noisy-channel model. A disguised word is a lattice: a sign may stand
for a letter it resembles, a separator for nothing or for the end of a word, a repeated letter
for one. A Viterbi search finds the reading that the lattice's costs and a character language
model, counted over the whole corpus, make likeliest. The restored words are then scored by how
much more often they stand in toxic texts than in clean ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.llm.calibration import TRAINING_ROWS, fitted_logistic, probability, training_texts

# Letters that a sign may stand for in disguised words.
SIGNS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c", "*": "aeiou", "#": "aeiou", "%": "aeiou",
}
SEPARATORS = set(" .-_*~'/\\|,:")
COST = {"sign": 1.0, "separator": 0.7, "boundary": 0.7, "repeat": 0.5, "keep_repeat": 1.0}
REMEMBERED = 40  # characters of the longest piece whose weight is remembered
SYMBOLS = 28  # word boundary, a-z, any other letter

# Signs between or before letters, a letter three times in a row, or single letters set apart.
_disguised = re.compile(r"[^\W\d_][^\w\s]+[^\W\d_]|[^\W\d_][\d@$!|+€£*#%_]+[^\W\d_]|(?:^|\s)[\d@$!€]+[^\W\d_]{2}")
_tripled = re.compile(r"([^\W\d_])\1\1")
_set_apart = re.compile(r"(?<!\w)[^\W_]([ .\-_*]{1,2}) {0,2}(?:(?:[^\W_]|[@$!])\1 {0,2}){2,}[^\W_](?!\w)")
_words = re.compile(r"[^\W\d_]+")


def _symbol(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27


def _symbol_table() -> np.ndarray:
    """Symbol of each code point below 0x3000; letters beyond count as other letters."""
    return np.array([_symbol(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x3000)], dtype=np.int64)


def count_character_trigrams(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each three symbols follow one another in all texts (28 x 28 x 28 counts)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, totals = _symbol_table(), np.zeros(SYMBOLS**3, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                codes = np.frombuffer(f" {text or ''} ".encode("utf-32-le"), dtype=np.uint32)
                s = np.where(codes < len(table), table[np.minimum(codes, len(table) - 1)], 27)
                totals += np.bincount(s[:-2] * SYMBOLS**2 + s[1:-1] * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], names=["gram", "n"])

    rows = docs.select(text_col).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(SYMBOLS**3)
    for row in rows:
        counts[row["gram"]] = row["n"]
    return counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


def trigram_costs(counts: np.ndarray) -> list[list[list[float]]]:
    """-log P(third | first two), backed by P(third | second) and P(third)."""
    one = (counts.sum((0, 1)) + 1) / (counts.sum() + SYMBOLS)
    two = (counts.sum(0) + 5 * one) / (counts.sum((0, 2))[:, None] + 5)
    three = (counts + 5 * two[None]) / (counts.sum(2)[:, :, None] + 5)
    return (-np.log(three)).tolist()


def restored(piece: str, costs: list[list[list[float]]], boundaries: bool = True) -> str:
    """The likeliest plain reading of a disguised word, or with ``boundaries`` of several words.

    A path's state is its last two symbols and the last character read, so a repeated letter is
    known as such; the cheapest path to each state is kept, as a chain of its letters.
    """
    piece = piece.lower()
    paths: dict[tuple[int, int, str], tuple] = {(0, 0, ""): (0.0, "", None)}
    for position, c in enumerate(piece):
        following: dict[tuple[int, int, str], tuple] = {}
        readings = [(c, _symbol(c), 0.0)] if c.isalpha() else [(letter, _symbol(letter), COST["sign"]) for letter in SIGNS.get(c, "")]
        for (a, b, last), path in paths.items():
            cost, before, _ = path
            following_costs = costs[a][b]
            steps = []
            for letter, s, extra in readings:
                repeated = COST["keep_repeat"] if letter == before and c == last else 0.0
                steps.append(((b, s, c), cost + extra + repeated + following_costs[s], letter))
            if c == last and c.isalpha():
                steps.append(((a, b, c), cost + COST["repeat"], ""))
            if c in SEPARATORS or not readings:
                steps.append(((a, b, last if c in SEPARATORS else c), cost + COST["separator"], ""))
            if boundaries and c in SEPARATORS:
                if b:
                    steps.append(((b, 0, ""), cost + COST["boundary"] + following_costs[0], " "))
                else:
                    steps.append(((a, b, last), cost, ""))  # one of several separators between two words
            if not c.isalpha() and position == len(piece) - 1:
                steps.append(((a, b, c), cost + COST["separator"] * bool(readings), ""))  # punctuation after the word
            for state, total, letter in steps:
                if state not in following or total < following[state][0]:
                    following[state] = (total, letter, path) if letter else (total, *path[1:])
        paths = following
    path = min(((cost + (costs[a][b][0] if b else 0.0), letter, rest) for (a, b, _), (cost, letter, rest) in paths.items()), key=lambda p: p[0])
    letters = []
    while path:
        letters.append(path[1])
        path = path[2]
    return "".join(reversed(letters))


def pieces(text: str) -> set[str]:
    """What stands between white space, and runs of single letters set apart, of any length."""
    return set(text.split()) | {m[0].replace(" ", ".") for m in _set_apart.finditer(text)}


def plain_words(token: str, costs: list[list[list[float]]]) -> set[str]:
    """Lower-case words of a piece of text without white space, as written and as restored."""
    core = token.strip(".,;:?!\"'")
    if core.isalpha() and not _tripled.search(core):
        return {core.lower()}
    found = set(_words.findall(token.lower()))
    if _disguised.search(token) or _tripled.search(core):
        found.add(restored(token, costs, boundaries=False))
        if not SEPARATORS.isdisjoint(core):
            found.update(restored(token, costs).split())
        if core[:1].lower() in ("a", "i") and core[1:2] in SEPARATORS:  # "a" and "I" are words of their own before a word set apart
            found.add(restored(core[2:], costs, boundaries=False))
    return found


@dataclass
class ToxicityModel:
    costs: list[list[list[float]]]
    weights: dict[str, float] = field(default_factory=dict)
    curve: tuple[float, float, float, float] = (0.0, 1.0, 0.0, 0.0)


def features(words: set[str]) -> set[str]:
    """Words and their first three to five letters, which inflected forms share."""
    return words | {f"{w[:n]}-" for w in words for n in (3, 4, 5) if len(w) >= n}


class TokenWeights(dict):
    """Maps a piece of text to the largest weight of its words, and remembers ``most`` of them."""

    def __init__(self, model: ToxicityModel, most: int = 400_000):
        self.model, self.most = model, most

    def __missing__(self, token: str) -> float:
        known = self.model.weights
        weight = max((known.get(f, 0.0) for f in features(plain_words(token, self.model.costs))), default=0.0)
        if len(token) <= REMEMBERED:
            if len(self) >= self.most:
                self.clear()
            self[token] = weight
        return weight

    def of_text(self, text: str) -> float:
        return max(map(self.__getitem__, pieces(text)), default=0.0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS, support: int = 3, text_col: str = "text", **columns: str) -> ToxicityModel:
    """Learn from ``labels`` (id, toxic: 1 or 0) on at most ``most`` labelled rows.

    The language model is counted over all of ``docs``. A word gets a weight if at least
    ``support`` toxic sample texts hold it: the log of how much likelier it is in a toxic text.
    """
    costs = trigram_costs(count_character_trigrams(docs, text_col))
    rows = training_texts(docs, labels, "toxic", most, text_col=text_col, **columns)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                found: set[str] = set()
                for token in pieces(text):
                    found |= plain_words(token, costs)
                names = sorted(features(found))
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([label] * len(names), pa.int32())], names=["word", "label"])

    totals = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    counted = (
        rows.mapInArrow(words, "word string, label int")
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .filter((F.col("toxic") >= support) & (F.col("toxic") * (clean + 1) > (F.col("clean") - 1) * (toxic + 1)))
        .collect()
    )

    def weights(own_toxic: int, own_clean: int) -> dict[str, float]:
        """Weights as they are without one toxic or one clean text that holds the word."""
        return {
            r["word"]: max(0.0, float(np.log((r["toxic"] - own_toxic) / (toxic + 1)) - np.log((max(0, r["clean"] - own_clean) + 0.5) / (clean + 1))))
            for r in counted
            if r["toxic"] - own_toxic >= support - 1
        }

    # A training text is weighed without its own count, as a new text would be.
    scored = [
        _weighed(rows.filter(F.col("label") == label), ToxicityModel(costs, weights(label, 1 - label)), "label", "text").toPandas()
        for label in (0, 1)
    ]
    x, y = (np.concatenate([s[c].to_numpy(dtype=float) for s in scored]) for c in ("weight", "label"))
    return ToxicityModel(costs, weights(0, 0), fitted_logistic(x, y))


def _weighed(docs: DataFrame, model: ToxicityModel, id_col: str, text_col: str) -> DataFrame:
    schema = T.StructType([docs.schema[id_col], T.StructField("weight", T.DoubleType(), False), T.StructField("score", T.DoubleType(), False)])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = TokenWeights(shared.value)
        for batch in batches:
            x = np.array([weights.of_text(t.as_py() or "") for t in batch.column(1)], dtype=float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(x), pa.array(probability(x, shared.value.curve))], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(weigh, schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``score`` (0 to 1, higher: likelier toxic) of each row, from its whole text.

    A text is as toxic as its most telling word. Null and empty texts have no word and get the
    lowest score. Repeated rows are scored alike; other columns are ignored.
    """
    return _weighed(docs, model, id_col, text_col).drop("weight")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = TokenWeights(shared.value)
        for batch in batches:
            x = np.array([weights.of_text(t.as_py() or "") for t in batch.column(at)], dtype=float)
            yield batch.filter(pa.array(probability(x, shared.value.curve) < threshold))

    return docs.mapInArrow(keep, docs.schema)
