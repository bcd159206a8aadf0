"""The order book as a stream: requests and decisions arrive interleaved.

Spark's state store keeps what later events need: the first request of each
order, and the stock and the undecided orders of each product.  A batch reads
and writes only the small parts of that state which its events are about.
Results are appended to one table of outcomes by Spark's file sink, which
counts every batch once; stock and daily sales follow from it.

Events of one batch are applied by ``seq``, and later batches hold larger ones.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import MapState

from mercato.functions import cells
from mercato.functions.calendar import with_calendar
from mercato.operators import orders
from mercato.session import stored

EVENT_SCHEMA = ("seq long, event string, order_id string, user_id string, user_email string, product_id string, "
                "quantity long, ordered_at timestamp, owner_id string, decision string, dataset_id string, "
                "decided_at timestamp")
# Events with what the catalog and the upload register say about them.
KNOWN_SCHEMA = ("seq long, event string, order_id string, product_id string, quantity long, ordered_at timestamp, owner_id string, "
                "price_per_unit decimal(18,2), stock0 long, decision string, dataset_id string, decided_at timestamp")
# The order's request, its latest outcome, and the product's stock right after the event that led to it.
OUTCOME_SCHEMA = ("seq long, order_id string, outcome string, product_id string, quantity long, ordered_at timestamp, owner_id string, "
                  "price_per_unit decimal(18,2), total_price decimal(38,2), dataset_id string, decided_seq long, decided_at timestamp, "
                  "event_seq long, stock_after long")
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
SHUFFLE_TASKS = "spark.sql.shuffle.partitions"
# Python handles so many groups of keys in a batch, rather than each order and product by itself.
# The state store's keys depend on it: a stream keeps the number that it started with.
GROUPS = 256
# A group's state is kept in so many parts.  A call to the state store takes longer than reading hundreds of entries.
STATE_PARTS = 64


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _in_groups(events: DataFrame, key: str) -> GroupedData:
    """Events in ``GROUPS`` groups by the hash of a column; all events of one key are in one group."""
    return events.withColumn("group", F.pmod(F.xxhash64(key), F.lit(GROUPS))).groupBy("group")


def _by_seq(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(rows, ignore_index=True).sort_values("seq")


class Entries:
    """One group's dictionary in the state store; parts are read when a key of theirs comes up, and written by ``save``."""

    SCHEMAS = ("part int", "entries binary")

    def __init__(self, state: MapState) -> None:
        self.state, self.parts, self.stored, self.changed = state, {}, set(), set()

    def _part(self, key: str) -> tuple[int, dict]:
        number = zlib.crc32(str(key).encode()) % STATE_PARTS
        if number not in self.parts:
            kept = self.state.getValue((number,))
            self.parts[number] = pickle.loads(kept[0]) if kept else {}
            if kept:
                self.stored.add(number)
        return number, self.parts[number]

    def get(self, key: str):
        return self._part(key)[1].get(key)

    def put(self, key: str, value) -> None:
        number, entries = self._part(key)
        entries[key] = value
        self.changed.add(number)

    def remove(self, key: str) -> None:
        number, entries = self._part(key)
        del entries[key]
        self.changed.add(number)

    def save(self) -> None:
        for number in self.changed:
            if self.parts[number]:
                self.state.updateValue((number,), (pickle.dumps(self.parts[number]),))
            elif number in self.stored:
                self.state.removeKey((number,))


class FirstRequests(StatefulProcessor):
    """By order: marks repeated requests, and tells decisions which product they are about."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getMapState("first", *Entries.SCHEMAS)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        events = _by_seq(rows)
        firsts, kinds, products = Entries(self.first), [], []
        for seq, kind, order, product in zip(*(events[c].tolist() for c in ("seq", "event", "order_id", "product_id"))):
            first = firsts.get(order)
            if kind == "decision":
                kind, product = (kind, first[1]) if first and seq > first[0] else (None, None)
            elif first is None:
                firsts.put(order, (seq, product))
            else:
                kind = "duplicate" if seq != first[0] else None  # else it was delivered again
            kinds.append(kind)
            products.append(product)
        firsts.save()
        events["event"], events["product_id"] = pd.Series(kinds, events.index, object), pd.Series(products, events.index, object)
        yield events.loc[events["event"].notna(), _names(KNOWN_SCHEMA)]

    def close(self) -> None:
        pass


class ProductLedger(StatefulProcessor):
    """By product: accepts requests that the stock covers, and settles each accepted order once.

    Orders that are placed and decided in the same batch never reach the state store.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.stock = handle.getMapState("stock", *Entries.SCHEMAS)
        self.undecided = handle.getMapState("undecided", *Entries.SCHEMAS)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        events = _by_seq(rows).astype(object)
        stocks, undecided, outcomes = Entries(self.stock), Entries(self.undecided), []
        for event in events.where(events.notna(), None).itertuples(index=False):
            product, order = event.product_id, event.order_id
            stock = before = stocks.get(product)
            if stock is None and event.event == "request" and event.owner_id is not None:
                stock = event.stock0
            seq, quantity, ordered_at, owner, price = event.seq, event.quantity, event.ordered_at, event.owner_id, event.price_per_unit
            decided = (None, None, None)
            if event.event == "decision":
                open_order = undecided.get(order)
                if not open_order or open_order[3] != event.owner_id:
                    continue
                undecided.remove(order)
                seq, quantity, ordered_at, owner, price = open_order
                outcome = "rejected" if event.decision == "reject" else "injected"
                stock += quantity if outcome == "rejected" else 0
                decided = (event.dataset_id, event.seq, event.decided_at)
            elif event.event == "duplicate":
                outcome = "duplicate"
            elif owner is None:
                outcome = "unknown_product"
            elif quantity < 1:
                outcome = "bad_quantity"
            elif quantity > stock:
                outcome = "insufficient_stock"
            else:
                outcome = "pending"
                stock -= quantity
                undecided.put(order, (seq, quantity, ordered_at, owner, price))
            if stock != before:
                stocks.put(product, stock)
            sold = (owner, price, Decimal(price) * quantity) if outcome in ("pending", "injected", "rejected") else (None, None, None)
            outcomes.append((seq, order, outcome, product, quantity, ordered_at, *sold, *decided, event.seq, stock))
        stocks.save()
        undecided.save()
        yield pd.DataFrame(outcomes, columns=_names(OUTCOME_SCHEMA), dtype=object)

    def close(self) -> None:
        pass


def known_events(events: DataFrame, products: DataFrame, upload_files: DataFrame) -> DataFrame:
    """Requests with their product's owner, price and first stock, and those decisions that could count.

    A decision is 'inject' or 'reject' (trimmed, any case), and an inject
    names 'external' or one of the decider's sales uploads.
    """
    catalog = products.select("product_id", F.col("owner_id").alias("_seller"), F.col("price").alias("price_per_unit"), F.col("stock").alias("stock0"))
    own = upload_files.where("kind = 'sales'").select(F.col("file_id").alias("dataset_id"), "owner_id", F.lit(True).alias("_own"))
    known = (events.withColumn("decision", F.lower(cells.strip("decision")))
             .join(catalog, "product_id", "left").join(own, ["dataset_id", "owner_id"], "left"))
    counts = F.expr("event = 'request' or decision = 'reject' or decision = 'inject' and (dataset_id = 'external' or _own)")
    # Without nulls, whole numbers stay whole on their way through pandas.
    return known.where(counts).fillna(0, subset=["quantity", "stock0"]).withColumn(
        "owner_id", F.when(F.col("event") == "request", F.col("_seller")).otherwise(F.col("owner_id"))).select(*_names(KNOWN_SCHEMA))


def start_order_stream(spark: SparkSession, arrivals: str, products: DataFrame, upload_files: DataFrame, folder: str, checkpoint: str):
    """Process the events that have arrived since the last start; ``order_outcomes`` reads the results."""
    events = known_events(spark.readStream.schema(EVENT_SCHEMA).parquet(arrivals), products, upload_files)
    routed = _in_groups(events, "order_id").transformWithStateInPandas(FirstRequests(), KNOWN_SCHEMA, "Append", "None")
    outcomes = _in_groups(routed, "product_id").transformWithStateInPandas(ProductLedger(), OUTCOME_SCHEMA, "Append", "None")
    before = {name: spark.conf.get(name) for name in (PROVIDER, SHUFFLE_TASKS)}
    spark.conf.set(PROVIDER, ROCKS_DB)  # the one that keeps several states a key; a query keeps the settings of its start
    # Each task opens its own store and Python worker, which takes longer than the events of a small one.
    spark.conf.set(SHUFFLE_TASKS, min(int(before[SHUFFLE_TASKS]), GROUPS, 2 * max(spark.sparkContext.defaultParallelism, 4)))
    try:
        return (outcomes.writeStream.format("parquet").option("path", f"{folder}/outcomes").option("checkpointLocation", checkpoint)
                .outputMode("append").trigger(availableNow=True).start())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _results(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(OUTCOME_SCHEMA).parquet(f"{folder}/outcomes")


def order_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every request that has arrived, with its latest outcome."""
    rows = _results(spark, folder)
    newest = rows.groupBy("seq").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "seq"]), "event_seq").alias("last"))
    return newest.select("seq", "last.*").drop("event_seq", "stock_after")


def stock_left(spark: SparkSession, folder: str) -> DataFrame:
    """(product_id, stock) of all catalog products that an event was about."""
    return _results(spark, folder).where("stock_after is not null").groupBy("product_id").agg(F.max_by("stock_after", "event_seq").alias("stock"))


def current_products(spark: SparkSession, folder: str, catalog: DataFrame) -> DataFrame:
    """The products table with its current stock."""
    left = stock_left(spark, folder).withColumnRenamed("stock", "left")
    return catalog.join(left, "product_id", "left").withColumn("stock", F.coalesce("left", "stock")).select(*catalog.columns)


def daily_sales(spark: SparkSession, folder: str, sales: DataFrame, products: DataFrame, upload_files: DataFrame) -> DataFrame:
    """The rows of ``sales`` that injected orders have touched, with every such order added once."""
    outcomes = stored(order_outcomes(spark, folder).where("outcome = 'injected'"), "injected")
    booked = orders.orders_to_sales(outcomes, stock_left(spark, folder), products, upload_files)
    return with_calendar(orders.daily_sales_after_orders(sales, booked, outcomes), "date")


def events_of(order_requests: DataFrame, order_decisions: DataFrame) -> DataFrame:
    """Requests and decisions as one event table in the stream's arrival schema."""
    req = order_requests.withColumn("event", F.lit("request"))
    dec = order_decisions.withColumn("event", F.lit("decision"))
    return req.unionByName(dec, allowMissingColumns=True).select(*_names(EVENT_SCHEMA))
