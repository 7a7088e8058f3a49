"""Order-dependent jobs against plain one-request-at-a-time loops on small generated inputs.

The inputs are built here and include NULL amounts, repeated keys, missing stock rows,
replacement chains and self-replacements. Small chunk widths force the keyed scan to split
every key over many chunks.
"""

import random

import pytest
from tillbook.operators.relabel import carrying_segments, final_labels
from tillbook.plans import catalog, inventory

STOCK_DDL = "store_id bigint, product_id bigint, quantity int"
REQUEST_DDL = "request_id bigint, store_id bigint, product_id bigint, restock_qty int, requested_at timestamp_ntz"


def _random_restocks(seed):
    rng = random.Random(seed)
    pairs = [(s, p) for s in (1, 2) for p in range(1, 6)]
    stocks = {}
    for pair in pairs:
        if rng.random() < 0.7:
            stocks[pair] = rng.choice([None, -3, 0, 4, 7, 25])
    requests = []
    for rid in rng.sample(range(1, 400), 60):
        s, p = rng.choice(pairs + [(9, 9)])
        requests.append((rid, s, p, rng.choice([None, -2, 0, 1, 3, 5, 10])))
    return stocks, requests


def _existing_model(stocks, requests):
    q = dict(stocks)
    out = {}
    for rid, s, p, amt in sorted(requests):
        key = (s, p)
        if q.get(key) is None:
            out[rid] = (None, None, "Product not found")
        else:
            old = q[key]
            new = None if amt is None else old + amt
            q[key] = new
            out[rid] = (old, new, "Success")
    return out, q


def _upsert_model(stocks, requests):
    q = dict(stocks)
    out = {}
    for rid, s, p, amt in sorted(requests):
        key = (s, p)
        cur = q.get(key)
        if cur is None:
            old, new = None, amt
        else:
            old, new = cur, (None if amt is None else cur + amt)
        q[key] = new
        out[rid] = (old, new, True)
    return out, q


def _frames(spark, stocks, requests):
    stock_df = spark.createDataFrame([(s, p, q) for (s, p), q in stocks.items()], STOCK_DDL)
    req_df = spark.createDataFrame([(rid, s, p, a, None) for rid, s, p, a in requests], REQUEST_DDL)
    return stock_df, req_df


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("chunk_width", [3, 4096])
def test_restock_existing_matches_loop(spark, seed, chunk_width):
    stocks, requests = _random_restocks(seed)
    stock_df, req_df = _frames(spark, stocks, requests)
    expected, final = _existing_model(stocks, requests)
    got = {
        r.request_id: (r.old_qty, r.new_qty, r.status)
        for r in inventory.restock_existing(req_df, stock_df, chunk_width=chunk_width).collect()
    }
    assert got == expected
    after = {(r.store_id, r.product_id): r.quantity for r in inventory.restock_existing_stocks(req_df, stock_df).collect()}
    assert after == {k: v for k, v in final.items() if k in stocks}


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("chunk_width", [3, 4096])
def test_restock_upsert_matches_loop(spark, seed, chunk_width):
    stocks, requests = _random_restocks(seed)
    stock_df, req_df = _frames(spark, stocks, requests)
    expected, final = _upsert_model(stocks, requests)
    got = {
        r.request_id: (r.old_qty, r.new_qty, r.success)
        for r in inventory.restock_upsert(req_df, stock_df, chunk_width=chunk_width).collect()
    }
    assert got == expected
    rows = inventory.restock_upsert_stocks(req_df, stock_df).collect()
    after = {(r.store_id, r.product_id): r.quantity for r in rows}
    assert len(rows) == len(after)
    assert after == final


def test_restock_examples(spark):
    stock_df = spark.createDataFrame([(1, 1, 7)], STOCK_DDL)
    req_df = spark.createDataFrame([(1, 1, 1, 5, None), (2, 1, 1, 3, None), (3, 2, 2, 5, None), (4, 2, 2, 3, None)], REQUEST_DDL)
    existing = {r.request_id: (r.old_qty, r.new_qty, r.status) for r in inventory.restock_existing(req_df, stock_df).collect()}
    assert existing[1] == (7, 12, "Success") and existing[2] == (12, 15, "Success")
    assert existing[3] == (None, None, "Product not found")
    upsert = {r.request_id: (r.old_qty, r.new_qty) for r in inventory.restock_upsert(req_df, stock_df).collect()}
    assert upsert[3] == (None, 5) and upsert[4] == (5, 8)


def _replenish_model(rows):
    by_product = {}
    for s, p, q in rows:
        by_product.setdefault(p, []).append((s, q))
    out = {}
    for p, items in by_product.items():
        added = 0
        for s, q in sorted(items):
            cur = None if q is None else q + added
            added += 50 if cur is not None and cur < 10 else 20 if cur is not None and cur < 50 else 0
        for s, q in items:
            out[(s, p)] = None if q is None else q + added
    return out


def test_auto_replenish_matches_loop(spark):
    rng = random.Random(7)
    rows = [(s, p, rng.choice([None, -4, 3, 9, 10, 30, 49, 50, 60])) for p in range(1, 30) for s in range(1, 4) if rng.random() < 0.8]
    df = spark.createDataFrame(rows, STOCK_DDL)
    got = {(r.store_id, r.product_id): r.quantity for r in inventory.auto_replenish(df).collect()}
    assert got == _replenish_model(rows)


def test_auto_replenish_examples(spark):
    df = spark.createDataFrame([(1, 1, 5), (2, 1, 30), (3, 1, 60), (1, 2, 60), (2, 2, 30), (3, 2, 5)], STOCK_DDL)
    got = {(r.store_id, r.product_id): r.quantity for r in inventory.auto_replenish(df).collect()}
    assert [got[(s, 1)] for s in (1, 2, 3)] == [55, 80, 110]
    assert [got[(s, 2)] for s in (1, 2, 3)] == [100, 70, 45]
    by_store = {(r.store_id, r.product_id): r.quantity for r in inventory.auto_replenish_by_store(df).collect()}
    assert [by_store[(s, 1)] for s in (1, 2, 3)] == [55, 50, 60]


def _retire_model(requests, lines):
    labels = dict(lines)
    status = {}
    retired = set()
    for rid, p, r in sorted(requests):
        if r is None and any(v == p for v in labels.values()):
            status[rid] = "Cannot discontinue, pending orders exist"
            continue
        if r is not None:
            labels = {k: (r if v == p else v) for k, v in labels.items()}
        status[rid] = "Product discontinued successfully"
        retired.add(p)
    return status, labels, retired


@pytest.mark.parametrize("seed", range(6))
def test_retirement_with_replacement_matches_loop(spark, seed):
    rng = random.Random(seed)
    products = list(range(1, 9))
    lines = {line_id: rng.choice(products) for line_id in range(1, 25) if rng.random() < 0.9}
    requests = []
    for rid in rng.sample(range(1, 100), 14):
        p = rng.choice(products + [42])
        r = rng.choice([None, None, p, rng.choice(products)])
        requests.append((rid, p, r))
    req_df = spark.createDataFrame([(rid, p, r, None) for rid, p, r in requests],
                                   "request_id bigint, product_id bigint, replacement_product_id bigint, requested_at timestamp_ntz")
    items = spark.createDataFrame([(lid, p, 1, None) for lid, p in lines.items()],
                                  "order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2)")
    stocks = spark.createDataFrame([(1, p, 5) for p in products], STOCK_DDL)
    prods = spark.createDataFrame([(p, f"p{p}", 1, 1, 2020, None) for p in products],
                                  "product_id bigint, product_name string, brand_id int, category_id int, model_year int, list_price decimal(10,2)")
    status, final_labels, retired = _retire_model(requests, lines)
    result = catalog.discontinue_with_replacement(req_df, items, stocks, prods)
    assert {r.request_id: r.status for r in result["outcomes"].collect()} == status
    assert {r.order_id: r.product_id for r in result["order_items"].collect()} == final_labels
    assert {r.product_id for r in result["products"].collect()} == set(products) - retired
    assert {r.product_id for r in result["stocks"].collect()} == set(products) - retired


def test_carrying_segments_do_not_depend_on_chunking(spark):
    rng = random.Random(3)
    events = spark.createDataFrame(
        [(t, rng.randint(1, 4), rng.randint(1, 4)) for t in rng.sample(range(1, 500), 60)],
        "time bigint, source bigint, target bigint",
    )
    carriers = spark.createDataFrame([(1,), (2,)], "label bigint")
    small = carrying_segments(events, carriers, chunk_width=3).collect()
    whole = carrying_segments(events, carriers, chunk_width=10**6).collect()
    assert sorted(small) == sorted(whole)
    assert len(small) > 2


def test_a_long_chain_of_hand_overs_is_followed_to_its_end(spark):
    """Label 0 is handed on 300 times; a second chain that no line ever reaches is left out."""
    chain = [(t, t - 1, t) for t in range(1, 301)]
    events = spark.createDataFrame(chain + [(1000 + t, 1000 + t, 1001 + t) for t in range(5)], "time bigint, source bigint, target bigint")
    segments = carrying_segments(events, spark.createDataFrame([(0,)], "label bigint"))
    assert sorted(r.label for r in segments.collect()) == list(range(301))
    assert [tuple(r) for r in final_labels(segments).collect()] == [(0, 300)]
