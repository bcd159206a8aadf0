"""Assistant chat log: action tags, intent routing, sessions and history.

Replies of the assistant may carry action tags that the service carries out:
``[ADD_PRODUCT: name, price, stock, category]``,
``[UPDATE_STOCK: name, change]`` and, in buyer sessions,
``[PLACE_ORDER: product_id, quantity]``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import cells
from mercato.operators import catalog

# Action tags and their numbers of fields; the first kind that a reply holds counts.
ADD_PRODUCT, UPDATE_STOCK, PLACE_ORDER = ("ADD_PRODUCT", 4), ("UPDATE_STOCK", 2), ("PLACE_ORDER", 2)

# Phrases that always route a store owner's message to the data assistant.
DATA_KEYWORDS = ["register", "add product", "update stock", "increase stock", "decrease stock", "new product"]
INTENTS = ["data", "ml", "combined", "unknown"]

TIES = 1000
INTEGER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def owners(products: DataFrame) -> DataFrame:
    return products.select(F.col("owner_id").alias("store_id")).distinct().withColumn("_owner", F.lit(True))


def first_tag(content: Column, name: str, fields: int) -> Column:
    """The first ``[name: a, b, ...]`` with enough fields as (text, fields), else null.

    A tag ends at the first closing bracket; further commas belong to its last
    field.
    """
    opening = f"[{name}:"
    pieces = F.split(content, re.escape(opening))
    inner = F.transform(F.filter(F.slice(pieces, 2, 1 << 30), lambda p: F.contains(p, F.lit("]"))),
                        lambda p: F.substring_index(p, "]", 1))
    body = F.get(F.filter(inner, lambda b: F.size(F.split(b, ",")) >= fields), F.lit(0))
    return F.when(body.isNotNull(), F.struct(F.concat(F.lit(opening), body, F.lit("]")).alias("text"),
                                             F.transform(F.split(body, ",", fields), cells.strip).alias("fields")))


def extract_actions(messages: DataFrame, products: DataFrame) -> DataFrame:
    """The action that each assistant reply asks for, one row a reply with a tag.

    A tag whose numbers cannot be read keeps its row, with ``action_error``.
    """
    m = messages.where(F.col("role") == "assistant").join(owners(products), "store_id", "left")
    m = m.withColumns({"_add": first_tag(F.col("content"), *ADD_PRODUCT), "_upd": first_tag(F.col("content"), *UPDATE_STOCK),
                       "_ord": F.when(F.col("_owner").isNull(), first_tag(F.col("content"), *PLACE_ORDER))})
    x = m.withColumns({
        "action": F.when(F.col("_add").isNotNull(), "add_product").when(F.col("_upd").isNotNull(), "update_stock")
        .when(F.col("_ord").isNotNull(), "place_order"), "_tag": F.coalesce("_add", "_upd", "_ord")})
    add, upd, order = (F.col("action") == v for v in ("add_product", "update_stock", "place_order"))

    def field(i):
        return F.get(F.col("_tag.fields"), F.lit(i))

    def as_long(t):
        return F.when(t.rlike(INTEGER), t.try_cast("long"))

    price = F.when(field(1).rlike(DECIMAL_NUMBER), field(1).try_cast("double"))
    number = as_long(field(1))
    return x.where(F.col("action").isNotNull()).select(
        "store_id", "session_id", "sent_at", "action", F.when(add | upd, field(0)).alias("name"),
        F.when(order, field(0)).alias("product_id"), F.when(add, price).alias("price"), F.when(add, as_long(field(2))).alias("stock"),
        F.when(add, field(3)).alias("category"), F.when(upd, number).alias("change"), F.when(order, number).alias("quantity"),
        F.when(add, price.isNull() | as_long(field(2)).isNull()).otherwise(number.isNull()).alias("action_error"),
        cells.strip(F.replace("content", F.col("_tag.text"), F.lit(""))).alias("remaining"))


def route_intents(messages: DataFrame, products: DataFrame) -> DataFrame:
    """Assistant for every user message: marketplace, data on inventory phrases, else the supplied label."""
    m = messages.select("store_id", "session_id", "sent_at", "role", "content",
                        F.when(F.col("role") == "assistant", F.struct(F.col("metadata.intent").alias("l"))).alias("_label"))
    # Newest first, the last label seen is that of the next assistant message; one pass over a session.
    newest_first = Window.partitionBy("store_id", "session_id").orderBy(F.desc("sent_at"), F.col("role") == "user")
    m = m.withColumn("_next_label", F.last("_label", ignorenulls=True).over(newest_first.rowsBetween(Window.unboundedPreceding, -1)))
    users = m.where(F.col("role") == "user").join(owners(products), "store_id", "left")
    text = F.lower("content")
    keyword = F.lit(False)
    for kw in DATA_KEYWORDS:
        keyword = keyword | text.contains(kw)
    label = F.col("_next_label.l")
    intent = (F.when(F.col("_owner").isNull(), "marketplace").when(keyword, "data")
              .when(label.isin(*INTENTS), label).otherwise("combined"))
    return users.select("store_id", "session_id", "sent_at", intent.alias("intent"))


def chat_sessions(messages: DataFrame) -> DataFrame:
    return (messages.where(F.col("session_id") != "").groupBy("store_id", "session_id")
            .agg(F.count(F.lit(1)).alias("message_count"), F.max("sent_at").alias("last_message")))


def chat_history(messages: DataFrame, n: int = 50, newest: bool = False) -> DataFrame:
    order = [F.col("sent_at"), F.col("role"), F.col("content")]
    w = Window.partitionBy("store_id", "session_id").orderBy(*([c.desc() for c in order] if newest else order))
    kept = messages.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    if newest:
        kept = kept.withColumn("_rn", F.row_number().over(Window.partitionBy("store_id", "session_id").orderBy(*order)))
    return kept.select("store_id", "session_id", F.col("_rn").cast("int").alias("position"), "sent_at", "role",
                       "content")


def delete_chat_sessions(messages: DataFrame, sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove whole sessions ``(store_id, session_id)``; returns (counts, next chat log)."""
    counts = (sessions.join(messages.groupBy("store_id", "session_id").agg(F.count(F.lit(1)).alias("removed")),
                            ["store_id", "session_id"], "left")
              .select("store_id", "session_id", F.coalesce("removed", F.lit(0)).cast("long").alias("removed")))
    return counts, messages.join(sessions, ["store_id", "session_id"], "left_anti")


def append_messages(messages: DataFrame, new: DataFrame) -> DataFrame:
    return messages.unionByName(new.select(*messages.columns))


def chat_stock_actions(messages: DataFrame, products: DataFrame) -> DataFrame:
    """Apply the stock updates that replies announce, in message order, clamping at zero."""
    acts = (extract_actions(messages, products)
            .where((F.col("action") == "update_stock") & ~F.col("action_error"))
            .select(F.col("store_id").alias("owner_id"), F.lower("name").alias("_key"), "change", "sent_at", "session_id"))
    targets = catalog.name_targets(products)
    matched = acts.join(targets, ["owner_id", "_key"])
    # Updates apply by message time in microseconds; those of one time in an order that hangs on their content alone.
    place = F.pmod(F.xxhash64("_key", "change", "session_id"), F.lit(TIES))
    events = matched.select("product_id", (F.unix_micros("sent_at") * TIES + place).alias("seq"), "change")
    out = catalog.clamped_totals(events, products, chunk=86_400_000_000 * 30 * TIES)
    return (out.join(products.select("product_id", "owner_id"), "product_id")
            .select("product_id", "owner_id", "stock", F.col("applied").alias("updates_applied")))
