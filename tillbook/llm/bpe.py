"""Byte-level BPE encoding and decoding with a public tokenizer's vocabulary.

A piece of text is a doubly linked list of symbols. A priority queue holds the rank of each
mergeable neighbouring pair; an entry whose symbols have changed since is stale and skipped.
Each distinct piece is merged once per Python worker and then looked up.
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The split pattern of the byte-level tokenizer files this module reads.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ROWS_AT_ONCE = 256


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary: printable
    Latin-1 bytes stand for themselves, the others take the code points from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def merged_symbols(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> tuple[int, ...]:
    """Apply ``merges`` ((left, right) -> (rank, merged)) to ``symbols``, lowest rank first and
    leftmost among equals."""
    n = len(symbols)
    before, after = list(range(-1, n)), [*range(1, n), -1]
    known = merges.get
    queue = [(found[0], i) for i in range(n - 1) if (found := known((symbols[i], symbols[i + 1])))]
    heapq.heapify(queue)
    while queue:
        rank, left = heapq.heappop(queue)
        right = after[left]
        if right < 0 or not (found := known((symbols[left], symbols[right]))) or found[0] != rank:
            continue  # one of the two symbols has been merged since
        symbols[left], symbols[right] = found[1], -1
        following = after[left] = after[right]
        after[right] = -1
        if following >= 0:
            before[following] = left
            if found := known((symbols[left], symbols[following])):
                heapq.heappush(queue, (found[0], left))
        previous = before[left]
        if previous >= 0 and (found := known((symbols[previous], symbols[left]))):
            heapq.heappush(queue, (found[0], previous))
    return tuple([s for s in symbols if s >= 0])


class BytePairTokenizer:
    """Encodes and decodes texts, built from the JSON text of a byte-level tokenizer file.

    Strings of the file's added tokens become their single ids wherever they stand in a text.
    Ids of words and pieces met before are remembered, up to ``remember`` of each; then the
    memory starts anew, which costs time and changes no result.
    """

    def __init__(self, tokenizer_json: str, remember: int = 450_000):
        spec = json.loads(tokenizer_json)
        vocabulary, letters = spec["model"]["vocab"], byte_letters()
        to_byte = {c: b for b, c in enumerate(letters)}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.of_byte = [vocabulary[c] for c in letters]
        self.strings = {i: bytes(to_byte[c] for c in token) for token, i in vocabulary.items()}
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.strings |= {i: content.encode() for content, i in self.added.items()}
        self.pieces = regex.compile(PIECES)
        self.splits = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.known_pieces = RememberedPieces(self, remember)
        self.words = RememberedWords(self, remember)

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self.splits.split(text) if self.splits else [text]:
            if part in self.added:
                ids.append(self.added[part])
            elif part:
                ids.extend(self._encode_plain(part))
        return ids

    def _encode_plain(self, text: str) -> list[int]:
        """A single space between two words always starts a piece, so words between such spaces
        are encoded one by one. White space beside a space belongs together: then the split
        pattern runs over the whole text."""
        first, *words = text.split(" ")
        if first and not first[-1].isspace():
            found = list(map(self.words.__getitem__, words))
            if None not in found:
                return [*self.encode_pieces(first), *chain.from_iterable(found)]
        return self.encode_pieces(text)

    def encode_pieces(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.known_pieces.__getitem__, self.pieces.findall(text))))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


class RememberedPieces(dict):
    """Maps a piece to its ids. Many words differ only in the punctuation around the same piece."""

    def __init__(self, tokenizer: BytePairTokenizer, most: int):
        self.tokenizer, self.most = tokenizer, most

    def __missing__(self, piece: str) -> array:
        symbols = list(map(self.tokenizer.of_byte.__getitem__, piece.encode()))
        ids = array("i", merged_symbols(symbols, self.tokenizer.merges))
        if len(self) >= self.most:
            self.clear()
        self[piece] = ids
        return ids


class RememberedWords(dict):
    """Maps a word to the ids of a space and the word; to None if white space bounds the word."""

    def __init__(self, tokenizer: BytePairTokenizer, most: int):
        self.tokenizer, self.most = tokenizer, most

    def __missing__(self, word: str) -> array | None:
        ids = None
        if word and not word[0].isspace() and not word[-1].isspace():
            ids = array("i", self.tokenizer.encode_pieces(" " + word))
        if len(self) >= self.most:
            self.clear()
        self[word] = ids
        return ids


def encode_and_decode(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) and ``decoded`` (text of those ids) in place of the text.

    A null text is encoded as an empty one, which has no ids. Every other column stays; columns
    already named like the two new ones are replaced. The tokenizer file is read by the driver
    and sent to the executors once; its vocabulary bounds its size.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    others = [c for c in docs.columns if c not in (text_col, "token_ids", "decoded")]
    schema = T.StructType(
        [docs.schema[c] for c in others]
        + [T.StructField("token_ids", T.ArrayType(T.IntegerType(), False), False), T.StructField("decoded", T.StringType(), False)]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(shared.value)
        for whole in batches:
            for batch in (whole.slice(i, ROWS_AT_ONCE) for i in range(0, whole.num_rows, ROWS_AT_ONCE)):
                lists, decoded = [], []
                for text in batch.column(len(others)).to_pylist():
                    ids = tokenizer.encode(text or "")
                    decoded.append(tokenizer.decode(ids))
                    lists.append(np.array(ids, dtype=np.int32))
                offsets = np.cumsum([0, *map(len, lists)], dtype=np.int32)
                flat = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(lists)))
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(others)], flat, pa.array(decoded, pa.string())], names=schema.names)

    return docs.select(*others, text_col).mapInArrow(encode, schema)


_TOKENIZERS: dict[int, BytePairTokenizer] = {}


def tokenizer_of(tokenizer_json: str) -> BytePairTokenizer:
    """This worker's tokenizer for a file's text, kept with the pieces it has learned."""
    key = hash(tokenizer_json)
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[key] = BytePairTokenizer(tokenizer_json)
    return _TOKENIZERS[key]
