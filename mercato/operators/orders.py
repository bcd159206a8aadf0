"""The order book: pricing, stock allocation, owners' decisions and bookings.

Requests and decisions share one arrival clock, ``seq``.  Everything that can
be decided from the tables alone is relational:

* a request is a *duplicate* when an earlier request carried its order id;
* a decision can only win for an order that was accepted, and then the first
  decision after the request whose owner, kind and dataset are right wins,
  because an order stays pending until its first valid decision.

Only acceptance needs a sequential pass: a request is accepted when the stock
left by every earlier acceptance (and, in the full lifecycle, every earlier
rejection that returned stock) covers it (see ``operators.allocation``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import cells
from mercato.operators import merge
from mercato.operators.allocation import stock_fold, stock_in_rounds
from mercato.operators.positions import page_bounds, with_running_total
from mercato.session import stored

def requests_with_products(order_requests: DataFrame, products: DataFrame) -> DataFrame:
    """Every request with its catalog product and the reason it cannot be placed, if any."""
    first = order_requests.groupBy("order_id").agg(F.min("seq").alias("_first_seq"))
    prod = products.select("product_id", "owner_id", "store_name", "product_name", "category",
                           F.col("price").alias("price_per_unit"), F.col("stock").alias("stock0"))
    r = order_requests.join(first, "order_id").join(prod, "product_id", "left")
    reason = (F.when(F.col("seq") != F.col("_first_seq"), "duplicate")
              .when(F.col("owner_id").isNull(), "unknown_product")
              .when(F.col("quantity") < 1, "bad_quantity"))
    return r.withColumn("reason", reason).drop("_first_seq")


def price_orders(order_requests: DataFrame, products: DataFrame) -> DataFrame:
    prod = products.select("product_id", "owner_id", "store_name", "product_name", "category",
                           F.col("price").alias("price_per_unit"))
    r = order_requests.join(prod, "product_id", "left")
    reason = F.when(F.col("owner_id").isNull(), "unknown_product").when(F.col("quantity") < 1, "bad_quantity")
    total = F.when(reason.isNull(), (F.col("price_per_unit") * F.col("quantity")).cast("decimal(38,2)"))
    return r.select("seq", "order_id", reason.alias("reject_reason"), "owner_id", "store_name", "product_name",
                    "category", "price_per_unit", total.alias("total_price"))


def winning_decisions(candidates: DataFrame, order_decisions: DataFrame, upload_files: DataFrame) -> DataFrame:
    """The first valid decision of each candidate order, if the order is accepted.

    Valid: later than the request, from the product's owner, 'inject' or
    'reject' (trimmed, any case), and an inject names 'external' or one of the
    owner's sales uploads.
    """
    kind = F.lower(cells.strip("decision"))
    own = (upload_files.where(F.col("kind") == "sales")
           .select(F.col("file_id").alias("dataset_id"), F.col("owner_id").alias("d_owner"))
           .withColumn("_own", F.lit(True)))
    dec = (order_decisions.select(F.col("seq").alias("d_seq"), "order_id", F.col("owner_id").alias("d_owner"),
                                  kind.alias("decision"), "dataset_id", "decided_at")
           .where(F.col("decision").isin("inject", "reject"))
           .join(own, ["dataset_id", "d_owner"], "left")
           .where((F.col("decision") == "reject") | (F.col("dataset_id") == "external") | F.col("_own").isNotNull()))
    cand = candidates.select("order_id", F.col("seq").alias("r_seq"), F.col("owner_id").alias("r_owner"))
    valid = (dec.join(cand, "order_id")
             .where((F.col("d_seq") > F.col("r_seq")) & (F.col("d_owner") == F.col("r_owner"))))
    return valid.groupBy("order_id").agg(
        F.min_by(F.struct("d_seq", "decision", "dataset_id", "decided_at"), "d_seq").alias("w")
    ).select("order_id", F.col("w.d_seq").alias("decided_seq"), F.col("w.decision").alias("decision"),
             F.col("w.dataset_id").alias("dataset_id"), F.col("w.decided_at").alias("decided_at"))


def request_events(candidates: DataFrame, winners: DataFrame | None) -> DataFrame:
    req = candidates.select("product_id", "seq", F.lit("R").alias("kind"), "order_id", "quantity", "stock0")
    if winners is None:
        return req.withColumn("will_return", F.lit(False))
    rejects = winners.where(F.col("decision") == "reject").select("order_id", "decided_seq")
    req = req.join(rejects.select("order_id", F.lit(True).alias("will_return")), "order_id", "left") \
        .fillna(False, subset=["will_return"])
    returns = (rejects.join(candidates.select("order_id", "product_id", "quantity", "stock0"), "order_id")
               .select("product_id", F.col("decided_seq").alias("seq"), F.lit("X").alias("kind"), "order_id",
                       "quantity", "stock0", F.lit(False).alias("will_return")))
    return req.unionByName(returns)


# Products with more requests than this are allocated over many tasks.
BUSY_REQUESTS = 1_000_000


def allocate_stock(order_requests: DataFrame, products: DataFrame, busy_requests: int = BUSY_REQUESTS) -> DataFrame:
    """Accept valid, first-time requests per product in arrival order while stock covers them."""
    cands = requests_with_products(order_requests, products).where(F.col("reason").isNull())
    columns = ("seq", "product_id", "accepted", "stock_after")
    busy = order_requests.groupBy("product_id").count().where(F.col("count") > busy_requests).select("product_id")
    if busy.isEmpty():
        return stock_fold(request_events(cands, None)).select(*columns)
    # They are few: each has at least ``busy_requests`` of all requests.
    busy = F.broadcast(stored(busy, "busy-products"))
    others = stock_fold(request_events(cands.join(busy, "product_id", "left_anti"), None))
    return others.select(*columns).unionByName(stock_in_rounds(cands.join(busy, "product_id", "left_semi")).select(*columns))


def placed_orders(order_requests: DataFrame, products: DataFrame) -> DataFrame:
    """The requests that allocation accepts, with owner and total, as they stand before any decision."""
    accepted = allocate_stock(order_requests, products).where(F.col("accepted")).select("seq")
    return (requests_with_products(order_requests, products).where(F.col("reason").isNull()).join(accepted, "seq", "left_semi")
            .withColumns({"outcome": F.lit("pending"),
                          "total_price": (F.col("price_per_unit") * F.col("quantity")).cast("decimal(38,2)")}))


def resolve_orders(order_requests: DataFrame, order_decisions: DataFrame, products: DataFrame,
                   upload_files: DataFrame) -> DataFrame:
    """Status of every order that allocation accepts, from its first valid decision."""
    cands = requests_with_products(order_requests, products).where(F.col("reason").isNull())
    accepted = allocate_stock(order_requests, products).where(F.col("accepted")).select("seq")
    orders = cands.join(accepted, "seq", "left_semi")
    wins = winning_decisions(orders, order_decisions, upload_files)
    return (orders.join(wins, "order_id", "left")
            .select("order_id", "owner_id",
                    F.when(F.col("decision") == "inject", "injected").when(F.col("decision") == "reject", "rejected")
                    .otherwise("pending").alias("status"),
                    "dataset_id", F.col("decided_at").alias("resolved_at")))


def restore_stock(order_requests: DataFrame, order_decisions: DataFrame, products: DataFrame,
                  upload_files: DataFrame) -> DataFrame:
    """Stock after allocation plus the quantities of orders that decisions reject."""
    alloc = allocate_stock(order_requests, products)
    last = alloc.groupBy("product_id").agg(F.max_by("stock_after", "seq").alias("stock_after"))
    status = resolve_orders(order_requests, order_decisions, products, upload_files)
    cands = (requests_with_products(order_requests, products).where(F.col("reason").isNull())
             .select("order_id", "product_id", "quantity"))
    returned = (status.where(F.col("status") == "rejected").join(cands, "order_id")
                .groupBy("product_id").agg(F.sum("quantity").cast("long").alias("returned")))
    return (last.join(returned, "product_id", "left")
            .select("product_id", (F.col("stock_after") + F.coalesce("returned", F.lit(0))).cast("long").alias("stock"),
                    F.coalesce("returned", F.lit(0)).cast("long").alias("returned")))


def order_lifecycle(order_requests: DataFrame, order_decisions: DataFrame, products: DataFrame,
                    upload_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Place, price and stock-check requests and apply decisions, interleaved by seq.

    Returns ``(outcomes, final_stock)``: one row per request with its outcome
    and the deciding decision, and the final stock of every product that saw
    an event.
    """
    r = requests_with_products(order_requests, products)
    cands = r.where(F.col("reason").isNull())
    wins = winning_decisions(cands, order_decisions, upload_files)
    folded = stock_fold(request_events(cands, wins))
    req_result = folded.where(F.col("kind") == "R").select("seq", "accepted")
    final_stock = folded.groupBy("product_id").agg(F.max_by("stock_after", "seq").alias("stock"))
    out = r.join(req_result, "seq", "left").join(wins, "order_id", "left")
    accepted = F.coalesce(F.col("accepted"), F.lit(False))
    outcome = (F.when(F.col("reason").isNotNull(), F.col("reason"))
               .when(~accepted, "insufficient_stock")
               .when(F.col("decision") == "inject", "injected")
               .when(F.col("decision") == "reject", "rejected")
               .otherwise("pending"))
    ok = F.col("reason").isNull() & accepted
    outcomes = out.select(
        "seq", "order_id", outcome.alias("outcome"),
        F.when(ok, F.col("owner_id")).alias("owner_id"),
        F.when(ok, F.col("price_per_unit")).alias("price_per_unit"),
        F.when(ok, (F.col("price_per_unit") * F.col("quantity")).cast("decimal(38,2)")).alias("total_price"),
        F.when(ok, F.col("dataset_id")).alias("dataset_id"),
        F.when(ok, F.col("decided_seq")).alias("decided_seq"),
        F.when(ok, F.col("decided_at")).alias("decided_at"),
        "product_id", "user_id", "user_email", "quantity", "ordered_at")
    return outcomes, final_stock


LIFECYCLE_COLUMNS = ("seq", "order_id", "outcome", "owner_id", "price_per_unit", "total_price", "dataset_id",
                     "decided_seq")


def accepted_orders(outcomes: DataFrame) -> DataFrame:
    """Orders the lifecycle accepted, with their final status."""
    return (outcomes.where(F.col("outcome").isin("pending", "injected", "rejected"))
            .withColumn("status", F.col("outcome")))


def orders_to_sales(outcomes: DataFrame, final_stock: DataFrame, products: DataFrame,
                    upload_files: DataFrame) -> DataFrame:
    """One sales row per order injected into one of its owner's sales uploads, dated on approval."""
    own = (upload_files.where(F.col("kind") == "sales")
           .select(F.col("file_id").alias("dataset_id"), "owner_id"))
    inj = outcomes.where(F.col("outcome") == "injected").join(own, ["dataset_id", "owner_id"], "left_semi")
    prod = products.select("product_id", "product_name", "category")
    return (inj.join(prod, "product_id", "left").join(final_stock, "product_id", "left")
            .select("order_id", "dataset_id", F.col("owner_id").alias("store_id"), "product_id",
                    cells.utc_date("decided_at").alias("date"), "product_name", "category",
                    F.col("quantity").cast("long").alias("quantity_sold"),
                    F.col("total_price").cast("decimal(38,2)").alias("revenue"),
                    cells.round_money(F.col("price_per_unit") * F.lit(0.6)).alias("cost"),
                    F.coalesce("stock", F.lit(0)).cast("long").alias("stock_level"),
                    "decided_seq"))


def increment_sales(sales: DataFrame, order_sales: DataFrame) -> DataFrame:
    """Add order sales onto the sales table per key; descriptive columns from the latest order."""
    grouped = order_sales.groupBy("store_id", "product_id", "date").agg(
        F.sum("quantity_sold").alias("quantity_sold"), F.sum("revenue").alias("revenue"),
        F.max_by(F.struct("product_name", "category", "cost", "stock_level"), "decided_seq").alias("d"))
    adds = grouped.select("store_id", "product_id", "date", "quantity_sold", "revenue", "d.*")
    return merge.add_to_sales(sales, adds, overwrite_descriptive=True)


def inject_external(sales: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add orders injected into the external dataset onto sales on their order day."""
    ext = outcomes.where((F.col("outcome") == "injected") & (F.col("dataset_id") == "external"))
    adds = ext.groupBy(F.col("owner_id").alias("store_id"), "product_id",
                       cells.utc_date("ordered_at").alias("date")).agg(
        F.sum("quantity").alias("quantity_sold"), F.sum("total_price").alias("revenue"))
    adds = adds.withColumns({c: F.lit(None) for c in ("product_name", "category", "cost", "stock_level")})
    return merge.add_to_sales(sales, adds, overwrite_descriptive=False)


CSV_COLUMNS = ("date", "product_id", "product_name", "quantity_sold", "revenue", "store_id", "category", "cost",
               "stock_level")


def sales_csv_rows(order_sales: DataFrame) -> DataFrame:
    return order_sales.select("dataset_id", *CSV_COLUMNS)


def _by_newest() -> list[Column]:
    return [F.desc("ordered_at"), F.desc("seq")]


def _newest_first(partition: str) -> Window:
    return Window.partitionBy(partition).orderBy(*_by_newest())


def pending_orders(outcomes: DataFrame) -> DataFrame:
    """Each owner's orders that await a decision, newest first, with their number."""
    pending = stored(outcomes.where(F.col("outcome") == "pending"), "pending")
    counts = pending.groupBy("owner_id").agg(F.count(F.lit(1)).alias("pending_count"))
    return (with_running_total(pending, ["owner_id"], _by_newest()).join(counts, "owner_id")
            .select("owner_id", "position", "order_id", "user_id", "product_id", "quantity", "total_price",
                    "ordered_at", "pending_count"))


def _history_page(accepted: DataFrame, reader: str, within: tuple[int, int], *columns: str) -> DataFrame:
    orders = stored(accepted, "orders")
    totals = orders.groupBy(reader).agg(F.count(F.lit(1)).alias("total"))
    return with_running_total(orders, [reader], _by_newest(), within=within).join(totals, reader).select(
        reader, "position", *columns, "order_id", "user_id", "product_id", "quantity", "total_price", "status", "ordered_at", "total")


def order_history(outcomes: DataFrame, page: int = 1, limit: int = 50) -> DataFrame:
    """One page of each owner's accepted orders, newest first, with their number."""
    return _history_page(accepted_orders(outcomes), "owner_id", page_bounds(page, limit, 100))


def buyer_order_history(outcomes: DataFrame, page: int = 1, limit: int = 20) -> DataFrame:
    """One page of each buyer's accepted orders, newest first, with their number."""
    known = accepted_orders(outcomes).where(F.col("user_id").isNotNull()).withColumn("buyer", F.col("user_id"))
    return _history_page(known, "buyer", page_bounds(page, limit, 50), "owner_id")


def buyer_recent_orders(outcomes: DataFrame, order_requests: DataFrame, n: int = 8) -> DataFrame:
    """Each buyer's latest orders matched by account id or by any of its e-mail addresses."""
    o = accepted_orders(outcomes).withColumn("_email", F.lower(cells.strip("user_email")))
    addresses = (order_requests.where(F.col("user_id").isNotNull() & F.col("user_email").isNotNull())
                 .select(F.col("user_id").alias("buyer"), F.lower(cells.strip("user_email")).alias("_email"))
                 .distinct())

    def latest(rows: DataFrame, by: str) -> DataFrame:
        """The newest ``n`` orders of each account or address; a buyer's newest are among them."""
        return rows.withColumn("_place", F.row_number().over(_newest_first(by))).where(F.col("_place") <= n).drop("_place")

    by_id = latest(o.where(F.col("user_id").isNotNull()), "user_id").withColumn("buyer", F.col("user_id"))
    by_mail = latest(o.where(F.col("_email").isNotNull()), "_email").join(addresses, "_email")
    matched = by_id.unionByName(by_mail).dropDuplicates(["buyer", "seq"])
    w = _newest_first("buyer")
    return (matched.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= n)
            .select("buyer", "position", "owner_id", "order_id", "user_id", "product_id", "quantity", "total_price",
                    "status", "ordered_at"))


def recent_activity(sales: DataFrame, placed: DataFrame, products: DataFrame, sales_n: int = 40,
                    orders_n: int = 15) -> DataFrame:
    """Each store's latest sales rows and latest placed orders (see ``placed_orders``), names filled from the catalog."""
    names = products.select("product_id", F.col("product_name").alias("_catalog_name"))
    ws = Window.partitionBy("store_id").orderBy(F.col("date").desc(), F.col("product_id").asc())
    s = (sales.withColumn("position", F.row_number().over(ws).cast("int")).where(F.col("position") <= sales_n)
         .select("store_id", F.lit("sale").alias("kind"), "position", F.col("date").alias("day"), "product_id",
                 "product_name", F.col("quantity_sold").cast("long").alias("quantity"),
                 F.col("revenue").cast("decimal(38,2)").alias("amount")))
    o = placed.withColumn("store_id", F.col("owner_id"))
    o = (o.withColumn("position", F.row_number().over(_newest_first("store_id")).cast("int"))
         .where(F.col("position") <= orders_n)
         .select("store_id", F.lit("order").alias("kind"), "position", cells.utc_date("ordered_at").alias("day"),
                 "product_id", F.lit(None).cast("string").alias("product_name"),
                 F.col("quantity").cast("long").alias("quantity"),
                 F.col("total_price").cast("decimal(38,2)").alias("amount")))
    both = s.unionByName(o).join(names, "product_id", "left")
    return both.select("store_id", "kind", "position", "day", "product_id",
                       F.coalesce("product_name", "_catalog_name", "product_id").alias("product_name"),
                       "quantity", "amount")


def basket_totals(order_requests: DataFrame, products: DataFrame) -> DataFrame:
    """Shopper baskets: repeated products merge (quantities add, first price kept), then totals.

    A basket is a buyer's set of requests on one UTC day; the price is the
    catalog price of the product.
    """
    r = (order_requests.where(F.col("quantity") > 0)
         .withColumn("buyer", F.coalesce("user_id", F.lower(cells.strip("user_email"))))
         .where(F.col("buyer").isNotNull())
         .withColumn("basket_day", cells.utc_date("ordered_at"))
         .join(products.select("product_id", "price"), "product_id"))
    lines = r.groupBy("buyer", "basket_day", "product_id").agg(
        F.sum("quantity").cast("long").alias("quantity"), F.min_by("price", "seq").alias("price"))
    return lines.groupBy("buyer", "basket_day").agg(
        F.count(F.lit(1)).alias("distinct_products"), F.sum("quantity").cast("long").alias("units"),
        F.sum(F.col("price") * F.col("quantity")).cast("decimal(38,2)").alias("value"))


def normalize_orders(outcomes: DataFrame, order_requests: DataFrame) -> DataFrame:
    """One order shape from current and legacy fields.

    Totals fall back from ``total_price`` to ``total_amount`` to 0, status from
    ``order_status`` to ``status`` to 'pending', time from ``ordered_at`` to
    ``created_at``, product from ``product_id`` to ``vendor_product_id`` and
    quantity to 1; an empty string or 0 counts as missing.  Injected orders
    display as 'Confirmed'.  Current orders come from the lifecycle outcome;
    legacy columns are used where the input has them.
    """
    o = outcomes
    for c, t in (("total_amount", "decimal(38,2)"), ("status", "string"), ("created_at", "timestamp"),
                 ("vendor_product_id", "string"), ("order_status", "string")):
        if c not in o.columns:
            o = o.withColumn(c, F.lit(None).cast(t))
    o = o.withColumn("order_status", F.coalesce("order_status", "outcome"))

    def present(c):
        col = F.col(c)
        is_zero = F.coalesce(col.cast("string").try_cast("double") == 0, F.lit(False))
        return F.when((col.cast("string") != "") & ~is_zero, col)

    status = F.coalesce(present("order_status"), present("status"), F.lit("pending"))
    return o.select(
        "order_id", "owner_id", "user_id",
        F.coalesce(present("product_id"), present("vendor_product_id")).alias("product_id"),
        F.coalesce(present("quantity"), F.lit(1)).cast("long").alias("quantity"),
        F.coalesce(present("total_price"), present("total_amount"), F.lit(0)).cast("decimal(38,2)").alias("total"),
        F.when(status == "injected", "Confirmed").otherwise(F.initcap(status)).alias("status"),
        F.coalesce("ordered_at", "created_at").alias("ordered_at"))


def daily_sales_after_orders(sales: DataFrame, order_sales: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Sales keys touched by injected orders, with every such order added once.

    Orders booked into an owner's dataset land on their approval day and set
    the descriptive columns from the latest such order; orders booked to the
    external dataset land on their order day and leave descriptive columns
    alone (null on new rows).
    """
    own = order_sales.select("store_id", "product_id", "date", "quantity_sold", "revenue", "product_name",
                             "category", "cost", "stock_level", "decided_seq")
    ext = (outcomes.where((F.col("outcome") == "injected") & (F.col("dataset_id") == "external"))
           .select(F.col("owner_id").alias("store_id"), "product_id", cells.utc_date("ordered_at").alias("date"),
                   F.col("quantity").alias("quantity_sold"), F.col("total_price").alias("revenue"),
                   *[F.lit(None).cast(t).alias(c) for c, t in (("product_name", "string"), ("category", "string"),
                                                               ("cost", "decimal(18,2)"), ("stock_level", "long"))],
                   F.lit(None).cast("long").alias("decided_seq")))
    grouped = own.unionByName(ext).groupBy("store_id", "product_id", "date").agg(
        F.sum("quantity_sold").alias("_add_q"), F.sum("revenue").cast("decimal(38,2)").alias("_add_r"),
        F.max_by(F.struct("product_name", "category", "cost", "stock_level"), "decided_seq").alias("_d"),
        F.max("decided_seq").isNotNull().alias("_has_own"))
    j = grouped.join(sales.select(*merge.SALES_COLUMNS), list(merge.KEY), "left")
    out = {
        "quantity_sold": (F.coalesce("quantity_sold", F.lit(0)) + F.col("_add_q")).cast("long"),
        "revenue": (F.coalesce(F.col("revenue").cast("decimal(38,2)"), F.lit(0)) + F.col("_add_r")).cast("decimal(38,2)"),
    }
    for c in ("product_name", "category", "cost", "stock_level"):
        out[c] = F.when(F.col("_has_own"), F.col(f"_d.{c}")).otherwise(F.col(c))
    return j.withColumns(out).select(*merge.SALES_COLUMNS)


def sales_ledger(uploads: DataFrame, order_sales: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The sales table from uploads and injected orders in the order in which they happened.

    ``uploads`` are cleaned lines of accepted files.  A line sets its key's
    quantity and revenue, and every other column that its file has; an order
    decided later adds to quantity and revenue.  An order booked to an owner's
    dataset also sets the other columns; one booked outside leaves them.  At
    equal times uploads come first.
    """
    keys, described = list(merge.KEY), ("product_name", "category", "cost", "stock_level")
    decided = outcomes.select("order_id", "decided_at")
    own = order_sales.join(decided, "order_id").select(
        *keys, *described, "quantity_sold", "revenue", F.struct(F.col("decided_at").alias("at"), F.lit(1).alias("kind"), F.lit("").alias("file_id"),
                                                               F.col("decided_seq").alias("place")).alias("_when"))
    outside = outcomes.where("outcome = 'injected' and dataset_id = 'external'").select(
        F.col("owner_id").alias("store_id"), "product_id", cells.utc_date("ordered_at").alias("date"),
        F.col("quantity").alias("quantity_sold"), F.col("total_price").alias("revenue"), F.col("decided_at").alias("_at"))
    lines = uploads.select(*keys, *described, "quantity_sold", "revenue", *[f"has_{c}" for c in merge.OPTIONAL],
                           F.struct(F.col("uploaded_at").alias("at"), F.lit(0).alias("kind"), "file_id", F.col("line_no").alias("place")).alias("_when"))
    settings = lines.unionByName(own.drop("quantity_sold", "revenue").withColumns({f"has_{c}": F.lit(True) for c in merge.OPTIONAL}), allowMissingColumns=True)
    upload = F.when(F.col("_when.kind") == 0, F.col("_when"))
    base = settings.groupBy(*keys).agg(
        F.max_by("product_name", "_when").alias("product_name"),
        *[F.max_by(c, F.when(F.col(f"has_{c}"), F.col("_when"))).alias(c) for c in merge.OPTIONAL],
        F.max_by(F.struct("quantity_sold", "revenue", "_when"), upload).alias("_last"))
    added = own.select(*keys, "quantity_sold", "revenue", F.col("_when.at").alias("_at")).unionByName(outside)
    # Each key's orders travel as a list, so that all lines are merged only once.
    listed = added.groupBy(*keys).agg(F.collect_list(F.struct("_at", "quantity_sold", "revenue")).alias("_orders"))
    later = F.filter("_orders", lambda o: F.col("_last._when.at").isNull() | (o["_at"] >= F.col("_last._when.at")))

    def total(field: str, kind: str) -> Column:
        """The sum of a number over the later orders, null without any."""
        values = F.filter(F.transform("_later", lambda o: o[field].cast(kind)), lambda v: v.isNotNull())
        return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0).cast(kind), lambda a, v: (a + v).cast(kind)))

    both = base.join(listed, keys, "full").withColumn("_later", later).withColumns(
        {"_quantity": total("quantity_sold", "long"), "_revenue": total("revenue", "decimal(38,2)")})
    return both.select(
        *keys, "product_name", "category",
        F.when(F.col("_quantity").isNull(), F.col("_last.quantity_sold")).otherwise(
            F.coalesce("_last.quantity_sold", F.lit(0)) + F.col("_quantity")).cast("long").alias("quantity_sold"),
        F.when(F.col("_quantity").isNull(), F.col("_last.revenue")).otherwise(
            F.coalesce("_last.revenue", F.lit(0)) + F.coalesce("_revenue", F.lit(0))).cast("decimal(38,2)").alias("revenue"),
        "cost", "stock_level")
