"""The all-sources stock ledger against a step-by-step simulation.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from mercato.operators import ledger

T0 = dt.datetime(2026, 1, 1)


def _simulate(products, changes, adjustments, requests, decisions, sales_uploads):
    stock = {p["product_id"]: p["stock"] for p in products}
    name = {p["product_id"]: p["product_name"].lower() for p in products}
    owner = {p["product_id"]: p["owner_id"] for p in products}
    alive = {p["product_id"]: True for p in products}
    accepted_count = {p["product_id"]: 0 for p in products}
    seen, pending = set(), {}
    events = ([("C", c) for c in changes] + [("A", a) for a in adjustments] + [("R", r) for r in requests]
              + [("X", d) for d in decisions])
    for kind, e in sorted(events, key=lambda x: x[1]["seq"]):
        if kind == "C":
            p = e["product_id"]
            if e["op"] in ("update", "delete") and p in owner and alive[p] and owner[p] == e["owner_id"]:
                if e["op"] == "delete":
                    alive[p] = False
                else:
                    if e["product_name"] is not None:
                        name[p] = e["product_name"].strip().lower()
                    if e["stock"] is not None:
                        stock[p] = max(0, e["stock"])
        elif kind == "A":
            hits = sorted(p for p in owner if alive[p] and owner[p] == e["owner_id"]
                          and name[p] == e["product_name"].strip().lower())
            if hits:
                stock[hits[0]] = max(0, stock[hits[0]] + e["change"])
        elif kind == "R":
            if e["order_id"] in seen:
                continue
            seen.add(e["order_id"])
            p = e["product_id"]
            if p not in owner or not alive[p] or e["quantity"] < 1 or stock[p] < e["quantity"]:
                continue
            stock[p] -= e["quantity"]
            accepted_count[p] += 1
            pending[e["order_id"]] = (p, e["quantity"])
        else:
            o = e["order_id"]
            d = e["decision"].strip().lower()
            if o not in pending or d not in ("inject", "reject"):
                continue
            p, q = pending[o]
            if owner[p] != e["owner_id"]:
                continue
            if d == "inject" and not (e["dataset_id"] == "external" or (e["dataset_id"], e["owner_id"]) in sales_uploads):
                continue
            del pending[o]
            if d == "reject":
                stock[p] += q
    return {p: (None if not alive[p] else stock[p], not alive[p], accepted_count[p]) for p in owner}


@pytest.mark.parametrize("seed", [11, 12, 13, 14])
def test_ledger_matches_simulation(spark, seed):
    rnd = random.Random(seed)
    owners = ["o1", "o2"]
    names = ["tea", "jam", "rice"]
    products = [{"product_id": f"P{i}", "owner_id": owners[i % 2], "product_name": rnd.choice(names).title(),
                 "stock": rnd.randint(0, 15)} for i in range(8)]
    seqs = iter(rnd.sample(range(1, 10_000), 400))
    changes, adjustments, requests, decisions = [], [], [], []
    for _ in range(40):
        p = rnd.choice(products)
        op = rnd.choice(["update", "update", "delete"]) if rnd.random() < 0.9 else "add"
        changes.append({"seq": next(seqs), "op": op, "owner_id": p["owner_id"] if rnd.random() < 0.8 else "o9",
                        "product_id": p["product_id"] if op != "add" else None,
                        "product_name": rnd.choice(names + [None, None]), "stock": rnd.choice([None, 3, 20, -4])})
    for _ in range(80):
        adjustments.append({"seq": next(seqs), "owner_id": rnd.choice(owners),
                            "product_name": " " + rnd.choice(names).upper(), "change": rnd.randint(-9, 9)})
    for i in range(120):
        p = rnd.choice(products + [{"product_id": "P99"}])
        oid = f"ORD{i if rnd.random() < 0.9 else 0}"
        requests.append({"seq": next(seqs), "order_id": oid, "product_id": p["product_id"],
                         "quantity": rnd.choice([0, 1, 2, 3, 5])})
    for _ in range(80):
        r = rnd.choice(requests)
        own = next((x["owner_id"] for x in products if x["product_id"] == r["product_id"]), "o1")
        decisions.append({"seq": next(seqs), "order_id": r["order_id"],
                          "owner_id": own if rnd.random() < 0.85 else "o9",
                          "decision": rnd.choice(["inject", " Reject ", "reject", "cancel"]),
                          "dataset_id": rnd.choice(["external", "F1", "F2", None])})
    sales_uploads = {("F1", "o1"), ("F2", "o2")}
    want = _simulate(products, changes, adjustments, requests, decisions, sales_uploads)

    prod_df = spark.createDataFrame(
        [(p["product_id"], p["owner_id"], "S", p["product_name"], "General", Decimal("10.00"), Decimal("1.00"),
          p["stock"], "", "", T0, T0) for p in products],
        "product_id string, owner_id string, store_name string, product_name string, category string, "
        "price decimal(18,2), cost decimal(18,2), stock long, description string, image_url string, "
        "created_at timestamp, updated_at timestamp")
    ch_df = spark.createDataFrame(
        [(c["seq"], c["op"], c["owner_id"], c["product_id"], c["product_name"], None, Decimal("5.00"), None,
          c["stock"], None, None, T0) for c in changes],
        "seq long, op string, owner_id string, product_id string, product_name string, category string, "
        "price decimal(18,2), cost decimal(18,2), stock long, description string, image_url string, "
        "changed_at timestamp")
    adj_df = spark.createDataFrame([(a["seq"], a["owner_id"], a["product_name"], a["change"], T0) for a in adjustments],
                                   "seq long, owner_id string, product_name string, change long, adjusted_at timestamp")
    req_df = spark.createDataFrame(
        [(r["seq"], r["order_id"], "u1", None, r["product_id"], r["quantity"], T0) for r in requests],
        "seq long, order_id string, user_id string, user_email string, product_id string, quantity long, "
        "ordered_at timestamp")
    dec_df = spark.createDataFrame(
        [(d["seq"], d["order_id"], d["owner_id"], d["decision"], d["dataset_id"], T0) for d in decisions],
        "seq long, order_id string, owner_id string, decision string, dataset_id string, decided_at timestamp")
    files = spark.createDataFrame([(f, o, "sales") for f, o in sales_uploads], "file_id string, owner_id string, kind string")
    got = {r.product_id: (r.stock, r.deleted, r.orders_accepted)
           for r in ledger.inventory_ledger(ch_df, adj_df, req_df, dec_df, prod_df, files).collect()}
    assert got == want
