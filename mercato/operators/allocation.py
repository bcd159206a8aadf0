"""Which requests the stock covers, in order of arrival.

Whether a request is accepted depends on all earlier ones of its product.  The
fold steps through them: Spark hash-partitions events by product and sorts
them by ``seq``, and the Python side streams Arrow batches of a partition with
a few integers of state, so that a product never has to fit in memory.

That is one task's work for each product.  Where stock only falls, a
best-seller spreads over many tasks instead: running totals show up to where
stock covers everything, and larger requests than what is then left can never
be accepted again.  The few that remain go through the same steps once more.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.positions import ONE_TASK_ROWS, with_running_total
from mercato.session import python_tasks, stored

# What is still open after so many rounds is stepped through.
ROUNDS = 12
FOLD_SCHEMA = "product_id string, seq long, kind string, accepted boolean, stock_after long"


def _stock_fold(batches):
    """Sequential stock check over events sorted by product and seq.

    Events: ``kind`` 'R' (request of ``quantity``), 'X' (a rejection that
    returns the quantity of order ``order_id`` if that order was accepted in
    this fold) or 'Y' (a rejection of an order accepted earlier, which always
    returns its quantity).
    """
    current = None
    stock = 0
    returnable: set = set()
    for pdf in batches:
        n = len(pdf)
        pids = pdf["product_id"].to_numpy()
        kinds = pdf["kind"].to_numpy()
        qty = pdf["quantity"].to_numpy(dtype=np.int64)
        start = pdf["stock0"].to_numpy(dtype=np.int64)
        orders = pdf["order_id"].to_numpy()
        will_return = pdf["will_return"].to_numpy(dtype=bool)
        accepted = np.zeros(n, dtype=bool)
        after = np.empty(n, dtype=np.int64)
        for i in range(n):
            if pids[i] != current:
                current, stock, returnable = pids[i], int(start[i]), set()
            if kinds[i] == "R":
                if stock >= qty[i]:
                    stock -= int(qty[i])
                    accepted[i] = True
                    if will_return[i]:
                        returnable.add(orders[i])
            elif kinds[i] == "Y":
                stock += int(qty[i])
                accepted[i] = True
            elif orders[i] in returnable:
                returnable.discard(orders[i])
                stock += int(qty[i])
                accepted[i] = True
            after[i] = stock
        yield pd.DataFrame({"product_id": pids, "seq": pdf["seq"].to_numpy(dtype=np.int64), "kind": kinds,
                            "accepted": accepted, "stock_after": after})


def stock_fold(events: DataFrame) -> DataFrame:
    """Run the stock check per product in seq order.

    ``events``: product_id, seq, kind, order_id, quantity, stock0, will_return.
    """
    ordered = (events.select("product_id", "seq", "kind", "order_id", F.col("quantity").cast("long"),
                             F.col("stock0").cast("long"), F.col("will_return").cast("boolean"))
               .repartition(python_tasks(events.sparkSession), "product_id")
               .sortWithinPartitions("product_id", "seq"))
    return ordered.mapInPandas(_stock_fold, FOLD_SCHEMA)


def stock_in_rounds(requests: DataFrame, rounds: int = ROUNDS, one_task_rows: int = ONE_TASK_ROWS) -> DataFrame:
    """``stock_fold`` for requests alone, spread over many tasks however many a product has.

    ``requests``: product_id, seq, quantity (1 or more), stock0.  Returns
    product_id, seq, accepted and stock_after.  In each round the requests up
    to the first that the stock cannot cover are accepted.  Later ones stay
    open only if they ask for no more than what is left.
    """
    requests = stored(requests.select("product_id", "seq", F.col("quantity").cast("long"), F.col("stock0").cast("long")), "requests")
    by_arrival = (["product_id"], [F.col("seq")])
    open_ones = requests.select("*", F.col("stock0").alias("_stock")).where("quantity <= stock0")
    accepted = []
    for _ in range(rounds):
        if open_ones.isEmpty():
            break
        running = stored(with_running_total(open_ones, *by_arrival, F.col("quantity"), "_needed", one_task_rows=one_task_rows), "running")
        accepted.append(running.where("_needed <= _stock").select("seq"))
        left = running.groupBy("product_id").agg(
            (F.max("_stock") - F.max(F.when(F.col("_needed") <= F.col("_stock"), F.col("_needed")))).alias("_left"))
        later = running.where("_needed > _stock").join(left, "product_id").where("quantity <= _left")
        open_ones = stored(later.select("product_id", "seq", "quantity", "stock0", F.col("_left").alias("_stock")), "open-requests")
    else:
        events = open_ones.select("product_id", "seq", F.lit("R").alias("kind"), F.lit(None).cast("string").alias("order_id"),
                                  "quantity", F.col("_stock").alias("stock0"), F.lit(False).alias("will_return"))
        accepted.append(stock_fold(events).where("accepted").select("seq"))
    taken = reduce(DataFrame.union, accepted, requests.select("seq").limit(0)).withColumn("accepted", F.lit(True))
    known = stored(requests.join(taken, "seq", "left").fillna(False, subset=["accepted"]), "allocated")
    used = with_running_total(known, *by_arrival, F.when(F.col("accepted"), F.col("quantity")).otherwise(0), "_used", one_task_rows=one_task_rows)
    return used.select("product_id", "seq", "accepted", (F.col("stock0") - F.col("_used")).alias("stock_after"))
