"""Keyword search, hard negatives and the byte model against brute force on small tables."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import odd_documents, results_of, texts_of
from tillbook.llm import hard_negatives, lexical_search, partial_matching

LOWER = {c: c + 32 for c in range(65, 91)}
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_ranking(texts: dict, items: dict, k: int) -> list[tuple]:
    held = {i: Counter(TERM.findall(t.translate(LOWER))) for i, t in texts.items()}
    held = {i: c for i, c in held.items() if c}
    n_docs, n_terms = len(held), sum(c.total() for c in held.values())
    df = Counter(term for c in held.values() for term in c)
    out = []
    for item, text in items.items():
        scores = []
        for i, c in held.items():
            m = 10 + 90 * c.total() * n_docs // n_terms
            terms = set(TERM.findall(text.translate(LOWER))) & set(c)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms)
            scores += [(-score, i)] if score else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("terms_at_once", [100_000, 40])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, terms_at_once):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", terms_at_once)
    docs = odd_documents(spark)
    texts = texts_of(docs)
    items = {0: texts[0][:200] + " Ünïcode", 1: texts[17], 2: "no such-thing !?", 3: "", 4: "ONE two", 5: texts[1][-90:]}
    asked = spark.createDataFrame([(i, t or None, "x") for i, t in items.items()], "item_id long, text string, doc_id string")
    found = lexical_search.rank_documents(docs, asked, k=4)
    assert sorted(map(tuple, found.collect())) == brute_force_ranking(texts, items, 4)


def test_blocks_are_skipped_only_when_no_document_in_them_can_enter():
    rng = np.random.default_rng(3)
    topics = rng.random((12, 60)) < 0.2
    impacts = (topics[rng.integers(0, 12, 3000)] * rng.integers(1, 90, (3000, 60))).astype(np.int32)
    weights, queries = np.arange(60, 0, -1), rng.random((25, 60)) < 0.1
    ranking = lexical_search.Ranking(25, 10)
    scored = lexical_search.search_shard(impacts, weights, queries, lexical_search.pa.array(range(3000)), ranking)
    for query, best in zip(queries, ranking.best):
        scores = impacts[:, query].astype(np.int64) @ weights[query]
        assert [(i, -s) for s, _, i in best] == [(i, scores[i]) for i in np.lexsort((np.arange(3000), -scores))[:10] if scores[i]]
    assert scored < (impacts @ queries.T.astype(int) > 0).sum() / 2


def test_search_of_empty_tables_is_empty(spark):
    docs = odd_documents(spark)
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0


def brute_force_negatives(rows: list[tuple], positives: int, negatives: int) -> list[tuple]:
    good = [(i, l, [math.floor(256 * x) for x in v]) for i, l, v in rows if l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, v in good:
        if anchor is None or anchor % 5:
            continue
        others = sorted((-sum(a * b for a, b in zip(v, w)), i, l) for i, l, w in good if i != anchor)
        for score, positive, _ in [x for x in others if x[2] == label][:positives]:
            near = [(s, i) for s, i, l in others if l != label and -50 * score <= -100 * s <= -95 * score]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(near[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("anchors_at_once", [20_000, 30])
def test_hard_negatives_equal_comparing_all_rows(spark, monkeypatch, anchors_at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", anchors_at_once)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    vectors = (centres[rng.integers(0, 6, 900)] + rng.normal(scale=0.4, size=(900, 8))).round(2).tolist()
    rows = [(i, int(rng.integers(0, 3)), v) for i, v in enumerate(vectors)]
    rows += [(900 + i, i % 3, vectors[7]) for i in range(40)]  # many equal vectors, so many ties
    rows += [(1000, None, vectors[0]), (1005, 1, None), (1010, 1, [None] * 8), (1015, 2, [float("nan")] * 8), (1020, 2, [float("inf")] * 8), (1025, 2, [1.0, 2.0]), (1030, 0, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, score string")
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force_negatives(rows, 5, 3)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_trees_hold_every_row_once_inside_its_boxes():
    rng = np.random.default_rng(8)
    vectors, labels = rng.integers(-99, 99, (5000, 5)), rng.integers(0, 2, 5000)
    tree = hard_negatives.packed_tree(vectors, labels)
    assert sorted(tree.rows) == list(range(5000))
    for node, below in enumerate(tree.children):
        inside = vectors[tree.rows[tree.first[node] : tree.last[node]]] if not below else np.concatenate([tree.low[below], tree.high[below]])
        assert (inside >= tree.low[node]).all() and (inside <= tree.high[node]).all()


class PlainByteModel:
    """Prediction by partial matching with nested dictionaries."""

    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for text in texts:
            for context, byte in self.symbols(text):
                for start in range(5):
                    self.after[context[start:]][byte] += 1

    @staticmethod
    def symbols(text):
        laid = b"\xfe" * 4 + text.translate(LOWER).encode() + b"\xff"
        return [(laid[i - 4 : i], laid[i]) for i in range(4, len(laid))]

    def log10(self, context: bytes, byte: int) -> float:
        value, excluded = 0.0, set()
        for start in range(5):
            seen = {b: n for b, n in self.after.get(context[start:], {}).items() if b not in excluded}
            if byte in seen:
                return value + math.log10(seen[byte] / (sum(seen.values()) + len(seen)))
            if seen:
                value += math.log10(len(seen) / (sum(seen.values()) + len(seen)))
            excluded |= set(seen)
        return value - math.log10(255 - len(excluded))


@pytest.mark.parametrize("chunk_bytes", [1 << 23, 10_000])
def test_byte_and_word_scores_equal_a_plain_model(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(partial_matching, "CHUNK_BYTES", chunk_bytes)
    docs = odd_documents(spark).filter("doc_id <> 21")
    texts = texts_of(docs)
    found = results_of(partial_matching.score_texts(docs, F.col("doc_id") % 4 != 0))
    learned = [t for i, t in texts.items() if i % 4]
    model = PlainByteModel(learned)
    words = lambda text: [*WORD.findall(text.translate(LOWER)), None]
    counts = Counter(w for t in learned for w in words(t))
    total, different = counts.total(), len(counts)
    for i, text in texts.items():
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words(text)), sum(counts[w] > 0 for w in words(text)), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (different + 1))) for w in words(text)))
        assert row["score"] == pytest.approx(sum(model.log10(*s) for s in model.symbols(text)))
    for context in (b"\xfe\xfe\xfe\xfe", b"zzqx", b"and "):
        assert sum(10 ** model.log10(context, b) for b in range(256) if b != 0xFE) == pytest.approx(1)


def test_byte_model_with_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id long, text string")
    found = results_of(partial_matching.score_texts(docs, F.lit(None).cast("boolean")))
    assert [found[i]["score"] for i in (1, 2)] == pytest.approx([-3 * math.log10(255), -math.log10(255)])
    assert partial_matching.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_long_texts_are_coded_the_same_in_pieces(monkeypatch):
    texts = partial_matching.pa.array(["Abc defg hij", "", "x", "another text of some length"])
    whole = [np.concatenate(x) for x in zip(*partial_matching._coded(texts))]
    monkeypatch.setattr(partial_matching, "BYTES_AT_ONCE", 5)
    for a, b in zip(whole, [np.concatenate(x) for x in zip(*partial_matching._coded(texts))]):
        assert (a == b).all()
