"""Exact copies, near copies and repeated passages against brute force."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import made_up_words, odd_documents, results_of, texts_of
from tillbook.llm import exact_dedup, jaccard_join, repeated_passages
from tillbook.llm.components import connected_components
from tillbook.llm.storage import shared_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_exact_copies_keep_the_largest_id_and_later_batches_add_nothing(spark):
    docs = odd_documents(spark)
    location = shared_folder(spark, "test-index")
    found = results_of(exact_dedup.deduplicate(docs, exact_dedup.DigestIndex(spark, location, buckets=4)))
    groups = defaultdict(list)
    for i, text in texts_of(docs).items():
        groups[text].append(i)
    for ids in groups.values():
        for i in ids:
            assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (max(ids), len(ids), i == max(ids))

    later = spark.createDataFrame([(900, "one"), (901, "new text")], "doc_id long, text string")
    again = results_of(exact_dedup.deduplicate(later, exact_dedup.DigestIndex(spark, location, buckets=4)))
    assert (again[900]["kept"], again[900]["keep_id"]) == (False, next(i for i, t in texts_of(docs).items() if t == "one"))
    assert again[901]["kept"]


def test_repeating_a_batch_after_a_failed_write_keeps_its_documents(spark):
    docs, location = odd_documents(spark), shared_folder(spark, "test-index")
    index = exact_dedup.DigestIndex(spark, location, buckets=4)
    first = exact_dedup.without_copies(docs, index, batch="monday").collect()
    again = exact_dedup.without_copies(docs, exact_dedup.DigestIndex(spark, location, buckets=4), batch="monday").collect()
    assert sorted(r.doc_id for r in again) == sorted(r.doc_id for r in first) and first
    assert exact_dedup.without_copies(docs, index, batch="tuesday").isEmpty()


def test_one_row_stays_for_each_text_even_among_repeated_rows(spark):
    rows = [(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, "a"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = exact_dedup.without_copies(docs, exact_dedup.DigestIndex(spark, shared_folder(spark, "test-index"), buckets=4))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(2, "a"), (None, "b"), (4, "")], key=str)


def brute_force_groups(texts: dict[int, str], length: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
        sets[i] = {tuple(w[k : k + length]) for k in range(max(1, len(w) - length + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize(("length", "percent", "block"), [(4, 85, 800), (5, 80, 800), (4, 92, 3)])
def test_near_copies_equal_brute_force(spark, monkeypatch, length, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    docs = odd_documents(spark)
    found = results_of(jaccard_join.near_duplicate_groups(docs, length, percent))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == brute_force_groups(texts_of(docs), length, percent)


def test_partial_overlaps_sum_to_the_whole():
    import numpy as np

    sets = [np.unique(np.array(s, dtype=np.uint64)) for s in ([1, 2, 3, 4, 5], [2, 3, 4, 5, 6], [9], [1, 2, 3, 4, 5])]
    small, large = (jaccard_join.linked_sets(sets, 66, fragment) for fragment in (2, 4096))
    assert (small == large).all()
    assert small[0].tolist() == [True, True, False, True]


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["component"] for r in connected_components(chain).collect()} == {0}


@pytest.mark.parametrize("cells", [repeated_passages.MOST_CELLS, 1 << 13])
def test_repeated_passages_equal_brute_force(spark, cells):
    docs = odd_documents(spark)
    found = results_of(repeated_passages.remove_repeated_passages(docs, most_cells=cells))
    seen = set()
    for i, text in sorted(texts_of(docs).items()):
        words = WORD.findall(text)
        gone = [False] * len(words)
        for s in range(len(words) - 19):
            window = tuple(words[s : s + 20])
            if window in seen:
                gone[s : s + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept_text"]) == (len(words), sum(gone), kept)


def test_passages_in_rows_without_id_stay_where_they_stand_first(spark):
    passage, other = " ".join(made_up_words(80, 30)), " ".join(made_up_words(81, 30))
    unique = " ".join(made_up_words(82, 3_000))
    rows = [(None, f"a {passage}"), (5, f"b {passage}"), (None, f"{other} c {other}"), (None, unique), (None, f"d e {other}"), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages.remove_repeated_passages(docs, most_cells=1 << 13).collect()
    kept = [r["kept_text"] for r in found]
    assert {f"a {passage}", "b", unique, ""} <= set(kept) and len(kept) == 6
    assert sum(text.count(other) for text in kept) == 1
    assert all(r["doc_id"] == 5 for r in found if r["kept_text"] == "b")


def test_empty_tables_give_empty_results(spark):
    none = odd_documents(spark).limit(0)
    assert exact_dedup.deduplicate(none, exact_dedup.DigestIndex(spark, shared_folder(spark, "test-index"), buckets=4)).isEmpty()
    assert jaccard_join.near_duplicate_groups(none).isEmpty()
    assert repeated_passages.remove_repeated_passages(none).isEmpty()


def test_word_hashes_do_not_depend_on_neighbours_or_pieces(monkeypatch):
    import pyarrow as pa

    from tillbook.llm import words

    texts = pa.array([" ".join(made_up_words(3, 900)), None, "", "a b", " ".join(made_up_words(4, 40))])
    whole = [h.tolist() for h in words.hashed_texts(texts)]
    monkeypatch.setattr(words, "BYTES_AT_ONCE", 64)
    assert [h.tolist() for h in words.hashed_texts(texts)] == whole
    assert [h.tolist() for h in words.hashed_texts(texts.slice(3))] == whole[3:]
