"""Text and vector work: record texts, embeddings, similarity search, digests.

Search is exact but does not compare every query with every record: records
are grouped by the nearest of a few pivots, and groups that the triangle
inequality rules out are never joined.  Spark limits the ranking to ``k`` rows
per query and task before any shuffle, and a store that holds a large share of
all records has them in many groups.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators import alerts, metrics
from mercato.session import python_tasks, stored


def sales_to_text(sales: DataFrame) -> DataFrame:
    """One labelled line per sales row (money with two decimals, N/A for missing values)."""
    na = F.lit("N/A")
    parts = [
        F.concat(F.lit("Date: "), F.date_format("date", "yyyy-MM-dd")),
        F.concat(F.lit("Product: "), F.col("product_name")),
        F.concat(F.lit("Product ID: "), F.col("product_id")),
        F.concat(F.lit("Category: "), F.coalesce(F.col("category"), na)),
        F.concat(F.lit("Quantity Sold: "), F.col("quantity_sold").cast("string"), F.lit(" units")),
        F.concat(F.lit("Revenue: ₹"), F.col("revenue").cast("decimal(38,2)").cast("string")),
        F.concat(F.lit("Stock Level: "), F.coalesce(F.col("stock_level").cast("string"), na),
                 F.lit(" units remaining")),
        F.concat(F.lit("Cost: ₹"), F.coalesce(F.col("cost").cast("decimal(38,2)").cast("string"), na),
                 F.lit(" per unit")),
    ]
    return sales.select("store_id", "product_id", "date", F.concat_ws(" | ", *parts).alias("text"))


def hashed_token_encoder(dim: int = 16) -> Callable[[pd.Series], pd.Series]:
    """Offline default encoder: lower-cased word tokens hashed into ``dim`` buckets, unit length.

    It is lexical only; pass a real text encoder for semantic search.
    """
    import re
    import zlib

    import numpy as np

    token = re.compile(r"\w+", re.UNICODE)

    def encode(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            v = np.zeros(dim, dtype=np.float32)
            for word in token.findall((text or "").lower()):
                v[zlib.crc32(word.encode()) % dim] += 1.0
            norm = float(np.linalg.norm(v))
            out.append((v / norm if norm else v).tolist())
        return pd.Series(out)

    return encode


def build_sales_index(texts: DataFrame, encoder: Callable[[pd.Series], pd.Series] | None = None) -> DataFrame:
    """Embed every record text with ``encoder`` (Arrow batches on the executors)."""
    encode = encoder or hashed_token_encoder()

    def embed(batches):
        for pdf in batches:
            yield pdf.assign(embedding=encode(pdf["text"]).to_numpy())

    schema = "store_id string, product_id string, date date, text string, embedding array<float>"
    spread = texts.select("store_id", "product_id", "date", "text").repartition(python_tasks(texts.sparkSession))
    return spread.mapInPandas(embed, schema)


def _distance(a: str | F.Column, b: str | F.Column) -> F.Column:
    sq = F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v))


# Vectors are grouped by the nearest of this many pivots.
PIVOTS = 16


def with_nearest_pivot(vectors: DataFrame, pivots: int = PIVOTS) -> tuple[DataFrame, list[list[float]]]:
    """Each different record with a vector, with the number of its nearest pivot and the distance to it.

    Pivots are some of the vectors, the same in every run: out of a small
    sample, each is the one furthest from those before it.
    """
    known = vectors.where(F.col("embedding").isNotNull()).select("store_id", "product_id", "date", F.col("embedding").alias("_vec")).distinct()
    sample = known.select("_vec").distinct().orderBy(F.xxhash64("_vec"), "_vec").limit(pivots * 16).collect()
    points = np.array([row["_vec"] for row in sample], float)
    centres: list[list[float]] = []
    away = np.full(len(points), np.inf)
    while len(centres) < pivots and len(points) and away.max() > 0:
        centres.append(points[away.argmax()].tolist())
        away = np.minimum(away, ((points - centres[-1]) ** 2).sum(axis=1))

    @F.pandas_udf("number int, away double")
    def nearest(own: pd.Series) -> pd.DataFrame:
        if not len(own):
            return pd.DataFrame({"number": [], "away": []})
        points, at = np.stack(own.to_list()).astype(float), np.array(centres)
        away = np.stack([np.sqrt(((points - centre) ** 2).sum(axis=1)) for centre in at], axis=1)
        return pd.DataFrame({"number": away.argmin(axis=1), "away": away.min(axis=1)})

    near = known.withColumn("_near", nearest("_vec"))
    return stored(near.select(*known.columns, F.col("_near.number").alias("_pivot"), F.col("_near.away").alias("_away")), "pivots"), centres


def _pivots(centres: list[list[float]]) -> F.Column:
    return F.array(*[F.struct(F.lit(n).alias("number"), F.array(*map(F.lit, c)).cast("array<double>").alias("at")) for n, c in enumerate(centres)]
                   ).cast("array<struct<number:int,at:array<double>>>")


def compared_pairs(queries: DataFrame, vectors: DataFrame, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """Pairs of queries and records of their store, without most records that cannot be among the ``k`` nearest.

    By the triangle inequality, a group of records lies at least and at most
    so far from a query as its pivot's distance tells.  The nearest groups
    with ``k`` records between them bound the k-th distance; groups, and then
    records, that must be further away are left out.
    """
    known, centres = with_nearest_pivot(vectors, pivots)
    groups = known.groupBy("store_id", "_pivot").agg(F.min("_away").alias("_nearest"), F.max("_away").alias("_furthest"), F.count("*").alias("_size"))
    asked = queries.select("query_id", "store_id", F.col("embedding").alias("_q"), F.inline(_pivots(centres))).select(
        "query_id", "store_id", "_q", F.col("number").alias("_pivot"), _distance("_q", "at").alias("_to_pivot"))
    reach = asked.join(groups, ["store_id", "_pivot"]).withColumn("_at_most", F.col("_to_pivot") + F.col("_furthest"))
    by_reach = Window.partitionBy("query_id").orderBy("_at_most", "_pivot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = reach.withColumn("_held", F.sum("_size").over(by_reach))
    enough = F.min(F.when(F.col("_held") >= k, F.col("_at_most"))).over(Window.partitionBy("query_id"))
    # The slack covers the rounding of distances.
    bounded = held.withColumn("_bound", F.coalesce(enough, F.lit(float("inf"))) + 1e-9)
    near = bounded.where("_to_pivot - _furthest <= _bound and _nearest - _to_pivot <= _bound").select(
        "query_id", "store_id", "_pivot", "_q", "_to_pivot", "_bound")
    return known.join(near, ["store_id", "_pivot"]).where("abs(_to_pivot - _away) <= _bound")


def similarity_search(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` records of the query's store nearest to each query vector (Euclidean, exact)."""
    pairs = compared_pairs(queries, vectors, k).withColumn("distance", _distance("_q", "_vec"))
    w = Window.partitionBy("query_id").orderBy("distance", "product_id", "date")
    return (pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("query_id", "rank", "store_id", "product_id", "date", "distance"))


def search_effort(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """How many of its store's records each query is compared with: query_id, compared and records."""
    records = vectors.where(F.col("embedding").isNotNull()).distinct().groupBy("store_id").agg(F.count("*").alias("records"))
    compared = compared_pairs(queries, vectors, k).groupBy("query_id").agg(F.count("*").alias("compared"))
    return queries.select("query_id", "store_id").join(records, "store_id", "left").join(compared, "query_id", "left").select(
        "query_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("compared", "records")])


def store_signal_report(sales: DataFrame, stored_alerts: DataFrame) -> DataFrame:
    """One combined signal record per store with sales."""
    summary = metrics.sales_summary(sales).select(
        "store_id", F.struct("first_date", "last_date", "total_revenue", "total_units", "distinct_products")
        .alias("summary"))

    def listed(df, order, fields, name):
        return df.groupBy("store_id").agg(
            F.transform(F.sort_array(F.collect_list(F.struct(order, F.struct(*fields).alias("v")))),
                        lambda s: s["v"]).alias(name))

    cats = listed(metrics.sales_by_category(sales), "rank", ["category", "revenue", "units"], "categories")
    top = listed(metrics.top_products(sales, 5), "rank", ["product_id", "product_name", "revenue", "units"], "top")
    bottom = listed(metrics.bottom_products(sales, 5), "rank", ["product_id", "product_name", "revenue", "units"],
                    "bottom")
    low = listed(metrics.low_stock_history(sales), "product_id", ["product_id", "date", "stock_level"], "low_stock")
    fc = alerts.forecast_signals(alerts.clip_forecast(alerts.stand_in_forecast(sales, 14)))
    forecast = listed(fc, "product_id", ["product_id", "total", "mean", "trend", "volatility_pct"], "forecast")
    sig = alerts.alert_signals(stored_alerts).withColumn("_order", F.struct(
        F.col("product_id").isNotNull().alias("a"), F.col("product_id").alias("b")))
    al = listed(sig, "_order", ["product_id", "critical_count", "warning_count"], "alerts")
    out = summary
    for part in (cats, top, bottom, low, forecast, al):
        out = out.join(part, "store_id", "left")
    empty = {
        "categories": "array<struct<category:string,revenue:decimal(38,2),units:bigint>>",
        "top": "array<struct<product_id:string,product_name:string,revenue:decimal(38,2),units:bigint>>",
        "bottom": "array<struct<product_id:string,product_name:string,revenue:decimal(38,2),units:bigint>>",
        "low_stock": "array<struct<product_id:string,date:date,stock_level:bigint>>",
        "forecast": "array<struct<product_id:string,total:double,mean:double,trend:string,volatility_pct:double>>",
        "alerts": "array<struct<product_id:string,critical_count:bigint,warning_count:bigint>>",
    }
    out = out.withColumns({c: F.coalesce(F.col(c), F.array().cast(t)) for c, t in empty.items()})
    return out.select("store_id", "summary", *empty,
                      (F.size("forecast") > 0).alias("has_forecast"), (F.size("alerts") > 0).alias("has_alerts"))


def context_digests(sales: DataFrame, products: DataFrame, stored_alerts: DataFrame, outcomes: DataFrame,
                    low_stock: int = 20, market_items: int = 30,
                    market_categories: int | None = None) -> DataFrame:
    """Short text digests per store (and one marketplace digest) for the assistants.

    Each digest is built from bounded aggregates: totals, counts and the top
    few rows of an ordered list, never from raw rows.  The marketplace digest
    names all categories, or the ``market_categories`` most common ones.
    """
    inv = products.groupBy(F.col("owner_id").alias("store_id")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("stock") < low_stock).alias("low"),
        F.sum("stock").alias("units"))
    inv_txt = inv.select("store_id", F.lit("inventory").alias("topic"), F.format_string(
        "Inventory: %d products, %d units in stock, %d below %d units.", "n", "units", "low", F.lit(low_stock))
        .alias("digest"))
    summ = metrics.sales_summary(sales)
    sales_txt = summ.select("store_id", F.lit("sales").alias("topic"), F.format_string(
        "Sales from %s to %s: revenue %s over %d units and %d products.",
        F.date_format("first_date", "yyyy-MM-dd"), F.date_format("last_date", "yyyy-MM-dd"),
        F.col("total_revenue").cast("string"), "total_units", "distinct_products").alias("digest"))
    fc = alerts.forecast_growth(alerts.clip_forecast(alerts.stand_in_forecast(sales, 14)))
    fc_store = fc.groupBy("store_id").agg(
        F.sum("total").alias("t"), F.count_if(F.col("label") == "increasing").alias("up"),
        F.count_if(F.col("label") == "decreasing").alias("down"))
    fc_txt = fc_store.select("store_id", F.lit("forecast").alias("topic"), F.format_string(
        "Next 14 days: about %.1f units expected; %d products growing, %d shrinking.", "t", "up", "down")
        .alias("digest"))
    acc = outcomes.where(F.col("outcome").isin("pending", "injected", "rejected"))
    act = acc.groupBy(F.col("owner_id").alias("store_id")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") == "pending").alias("p"),
        F.max("ordered_at").alias("last"))
    act_txt = act.select("store_id", F.lit("activity").alias("topic"), F.format_string(
        "Orders: %d accepted, %d awaiting a decision, latest on %s.", "n", "p",
        F.date_format("last", "yyyy-MM-dd")).alias("digest"))
    al = stored_alerts.groupBy("store_id").agg(
        F.count_if(F.col("severity") == "critical").alias("c"), F.count_if(F.col("severity") != "critical").alias("w"),
        F.count_if(~F.col("acknowledged")).alias("o"))
    al_txt = al.select("store_id", F.lit("alerts").alias("topic"), F.format_string(
        "Alerts: %d critical, %d warnings, %d not yet acknowledged.", "c", "w", "o").alias("digest"))
    w = Window.orderBy(F.col("created_at").desc(), F.col("product_id"))
    market = (products.where(F.col("stock") > 0).withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") <= market_items))
    common = products.groupBy("category").count()
    if market_categories is not None:
        common = common.orderBy(F.desc("count"), "category").limit(market_categories)
    cats = common.agg(F.sort_array(F.collect_list("category")).alias("c"))
    items = market.agg(F.sort_array(F.collect_list(F.struct("_rn", F.format_string(
        "%s (%s) at %s", "product_name", "category", F.col("price").cast("string")).alias("s")))).alias("l"))
    one = F.lit(1).alias("_one")
    market_txt = cats.select("*", one).join(items.select("*", one), "_one").select(
        F.lit(None).cast("string").alias("store_id"), F.lit("marketplace").alias("topic"),
        F.concat(F.lit("Categories: "), F.array_join("c", ", "), F.lit(". Products: "),
                 F.array_join(F.transform("l", lambda x: x["s"]), "; "), F.lit(".")).alias("digest"))
    return (inv_txt.unionByName(sales_txt).unionByName(fc_txt).unionByName(act_txt).unionByName(al_txt)
            .unionByName(market_txt))


INSIGHT_SCHEMA = ("array<struct<category:string,priority:string,title:string,description:string,action:string,"
                  "products:array<string>,metric_label:string,metric_value:string,confidence:int>>")

# Priority order of insights; a missing priority counts as low.
PRIORITY_ORDER = ["critical", "high", "medium", "low"]


def parse_insights(messages: DataFrame) -> DataFrame:
    """Insight lists written by the assistant, fences stripped, sorted by priority.

    Only assistant messages whose text, after removing a Markdown code fence,
    begins a JSON array are read.  One that cannot be read gives one row with
    ``unreadable`` set.  Insights sort stably by critical, high, medium, low
    (missing = low), then others.
    """
    body = F.regexp_replace(F.regexp_replace(F.col("content"), r"^\s*```(?:json)?\s*", ""), r"\s*```\s*$", "")
    m = (messages.where(F.col("role") == "assistant").select("store_id", "session_id", "sent_at", body.alias("body"))
         .where(F.col("body").startswith("[")))
    parsed = m.withColumn("items", F.from_json("body", INSIGHT_SCHEMA)).withColumn("unreadable", F.col("items").isNull())
    x = parsed.select("store_id", "session_id", "sent_at", "unreadable", F.posexplode_outer("items").alias("pos", "i")).where(
        "unreadable or pos is not null")
    pr = F.lower(F.coalesce(F.col("i.priority"), F.lit("low")))
    order = F.coalesce(F.array_position(F.array(*[F.lit(p) for p in PRIORITY_ORDER]), pr), F.lit(len(PRIORITY_ORDER) + 1))
    w = Window.partitionBy("store_id", "session_id", "sent_at").orderBy(order, "pos")
    return x.select("store_id", "session_id", "sent_at", F.row_number().over(w).cast("int").alias("rank"),
                    F.col("i.*"), "unreadable")
