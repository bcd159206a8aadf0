"""One stock ledger per product over every event source on the shared clock.

Catalog edits, manual adjustments, order requests and owners' decisions all
carry ``seq`` from one arrival clock.  Validity that does not depend on stock
is decided relationally:

* catalog edits are valid as ``apply_catalog_changes`` decides;
* an adjustment hits the owner's product whose name, at that moment, equals
  it ignoring case (smallest id).  Names change only through applied edits, so
  each product's name is a set of intervals of the clock, and the match is an
  equi-join on (owner, name) with a range filter;
* the deciding decision of an order is the first valid one after its request.

What remains is a per-product fold in seq order over stock-changing events,
run like the order book's: partitions hashed by product, sorted by seq, and
streamed through Arrow batches with constant state.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import cells
from mercato.operators import catalog, orders
from mercato.session import python_tasks

LEDGER_FOLD_SCHEMA = "product_id string, seq long, kind string, accepted boolean, stock_after long, alive boolean"

BIG = 2 ** 62


def _ledger_fold(batches):
    """Events per product in seq order.

    Kinds: 'U' set stock to ``amount`` (already floored at 0), 'D' delete,
    'A' adjust by ``amount`` clamped at 0, 'R' request ``amount`` units,
    'X' return ``amount`` units of order ``order_id`` if it was accepted.
    """
    current = None
    stock, alive, returnable = 0, True, set()
    for pdf in batches:
        n = len(pdf)
        pids = pdf["product_id"].to_numpy()
        kinds = pdf["kind"].to_numpy()
        amount = pdf["amount"].to_numpy(dtype=np.int64)
        start = pdf["stock0"].to_numpy(dtype=np.int64)
        orders_ = pdf["order_id"].to_numpy()
        will_return = pdf["will_return"].to_numpy(dtype=bool)
        accepted = np.zeros(n, dtype=bool)
        after = np.empty(n, dtype=np.int64)
        alive_after = np.empty(n, dtype=bool)
        for i in range(n):
            if pids[i] != current:
                current, stock, alive, returnable = pids[i], int(start[i]), True, set()
            k = kinds[i]
            if alive:
                if k == "U":
                    stock = int(amount[i])
                elif k == "D":
                    alive = False
                elif k == "A":
                    stock = max(0, stock + int(amount[i]))
                    accepted[i] = True
                elif k == "R":
                    if stock >= amount[i]:
                        stock -= int(amount[i])
                        accepted[i] = True
                        if will_return[i]:
                            returnable.add(orders_[i])
                elif k == "X" and orders_[i] in returnable:
                    returnable.discard(orders_[i])
                    stock += int(amount[i])
                    accepted[i] = True
            after[i] = stock
            alive_after[i] = alive
        yield pd.DataFrame({"product_id": pids, "seq": pdf["seq"].to_numpy(dtype=np.int64), "kind": kinds,
                            "accepted": accepted, "stock_after": after, "alive": alive_after})


def name_intervals(products: DataFrame, statuses: DataFrame, changes: DataFrame) -> DataFrame:
    """Per product: lower-cased name valid over [valid_from, valid_to) of the clock, until deletion."""
    applied = changes.join(statuses.where(F.col("status") == "applied").select("seq"), "seq", "left_semi") \
        .join(products.select("product_id"), "product_id", "left_semi")
    renames = applied.where((F.col("op") == "update") & F.col("product_name").isNotNull()).select(
        "product_id", F.col("seq").alias("valid_from"), F.lower(cells.strip("product_name")).alias("_key"))
    initial = products.select("product_id", F.lit(-BIG).cast("long").alias("valid_from"),
                              F.lower("product_name").alias("_key"))
    deleted = applied.where(F.col("op") == "delete").groupBy("product_id").agg(F.min("seq").alias("_deleted"))
    names = initial.unionByName(renames)
    w = Window.partitionBy("product_id").orderBy("valid_from")
    names = names.withColumn("valid_to", F.coalesce(F.lead("valid_from").over(w), F.lit(BIG)))
    names = names.join(deleted, "product_id", "left").withColumn(
        "valid_to", F.least("valid_to", F.coalesce("_deleted", F.lit(BIG))))
    owners = products.select("product_id", "owner_id")
    return names.where(F.col("valid_from") < F.col("valid_to")).join(owners, "product_id").drop("_deleted")


def inventory_ledger(catalog_changes: DataFrame, stock_adjustments: DataFrame, order_requests: DataFrame,
                     order_decisions: DataFrame, products: DataFrame, upload_files: DataFrame) -> DataFrame:
    statuses, _ = catalog.apply_catalog_changes(catalog_changes, products)
    known = products.select("product_id", F.col("stock").alias("stock0"))
    applied = (catalog_changes.join(statuses.where(F.col("status") == "applied").select("seq"), "seq", "left_semi")
               .join(known, "product_id"))
    edits = applied.where(((F.col("op") == "update") & F.col("stock").isNotNull()) | (F.col("op") == "delete")).select(
        "product_id", "seq", F.when(F.col("op") == "delete", "D").otherwise("U").alias("kind"),
        F.lit(None).cast("string").alias("order_id"),
        F.greatest(F.coalesce("stock", F.lit(0)), F.lit(0)).cast("long").alias("amount"), "stock0",
        F.lit(False).alias("will_return"))
    intervals = name_intervals(products, statuses, catalog_changes)
    adj = stock_adjustments.select("seq", "owner_id", F.lower(cells.strip("product_name")).alias("_key"), "change")
    hits = (adj.join(intervals, ["owner_id", "_key"])
            .where((F.col("seq") >= F.col("valid_from")) & (F.col("seq") < F.col("valid_to")))
            .groupBy("seq").agg(F.min("product_id").alias("product_id"), F.first("change").alias("change")))
    adjustments = hits.join(known, "product_id").select(
        "product_id", "seq", F.lit("A").alias("kind"), F.lit(None).cast("string").alias("order_id"),
        F.col("change").cast("long").alias("amount"), "stock0", F.lit(False).alias("will_return"))
    r = orders.requests_with_products(order_requests, products)
    cands = r.where(F.col("reason").isNull())
    wins = orders.winning_decisions(cands, order_decisions, upload_files)
    req_events = orders.request_events(cands, wins).withColumnRenamed("quantity", "amount")
    events = edits.unionByName(adjustments).unionByName(req_events.select(*edits.columns))
    ordered = (events.repartition(python_tasks(events.sparkSession), "product_id")
               .sortWithinPartitions("product_id", "seq"))
    folded = ordered.mapInPandas(_ledger_fold, LEDGER_FOLD_SCHEMA)
    final = folded.groupBy("product_id").agg(
        F.max_by(F.struct("stock_after", "alive"), "seq").alias("f"),
        F.count_if((F.col("kind") == "R") & F.col("accepted")).alias("orders_accepted"))
    return (products.select("product_id", "stock").join(final, "product_id", "left")
            .select("product_id",
                    F.when(F.coalesce(F.col("f.alive"), F.lit(True)),
                           F.coalesce(F.col("f.stock_after"), F.col("stock"))).cast("long").alias("stock"),
                    (~F.coalesce(F.col("f.alive"), F.lit(True))).alias("deleted"),
                    F.coalesce("orders_accepted", F.lit(0)).cast("long").alias("orders_accepted")))
