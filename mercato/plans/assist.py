"""Search, text and chat jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import chat, text
from mercato.plans.commerce import lifecycle_of
from mercato.plans.sales import alerts_of, over_current_sales, sales_of
from mercato.session import stored
from mercato.sources.tables import Tables


def sales_to_text(spark: SparkSession, root: str) -> DataFrame:
    return text.sales_to_text(sales_of(spark, root))


def build_sales_index(spark: SparkSession, root: str, encoder=None) -> DataFrame:
    return text.build_sales_index(text.sales_to_text(sales_of(spark, root)), encoder)


def similarity_search(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    t = Tables(spark, root)
    return text.similarity_search(t.vector_queries, t.sales_vectors, k)


def store_signal_report(spark: SparkSession, root: str) -> DataFrame:
    return text.store_signal_report(stored(sales_of(spark, root), "sales"), alerts_of(spark, root))


def context_digests(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return text.context_digests(stored(sales_of(spark, root), "sales"), t.products, alerts_of(spark, root), lifecycle_of(spark, root)[0])


def parse_insights(spark: SparkSession, root: str) -> DataFrame:
    return text.parse_insights(Tables(spark, root).chat_messages)


def extract_actions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return chat.extract_actions(t.chat_messages, t.products)


def route_intents(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return chat.route_intents(t.chat_messages, t.products)


def chat_sessions(spark: SparkSession, root: str) -> DataFrame:
    return chat.chat_sessions(Tables(spark, root).chat_messages)


def chat_history(spark: SparkSession, root: str, n: int = 50, newest: bool = False) -> DataFrame:
    return chat.chat_history(Tables(spark, root).chat_messages, n, newest)


def delete_chat_sessions(spark: SparkSession, root: str, sessions: DataFrame | None = None) -> DataFrame:
    """Counts of removed messages per requested session.

    Without an explicit request every non-empty session of the log is
    requested, plus the same session ids under a store that does not hold
    them, which must remove nothing.
    """
    messages = Tables(spark, root).chat_messages
    if sessions is None:
        own = messages.where(F.col("session_id") != "").select("store_id", "session_id").distinct()
        foreign = own.select(F.concat(F.lit("other-"), F.col("store_id")).alias("store_id"), "session_id")
        sessions = own.unionByName(foreign)
    counts, _ = chat.delete_chat_sessions(messages, sessions)
    return counts


def chat_stock_actions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return chat.chat_stock_actions(t.chat_messages, t.products)


# ---- reference SQL (DuckDB) over the same tables ----------------------------------------

CHAT_SESSIONS_SQL = """
SELECT store_id, session_id, count(*) AS message_count, max(sent_at) AS last_message
FROM chat_messages WHERE session_id <> '' GROUP BY store_id, session_id
"""

SIMILARITY_SEARCH_SQL = """
WITH cands AS (
  SELECT DISTINCT store_id, product_id, date, embedding FROM sales_vectors WHERE embedding IS NOT NULL
), pairs AS (
  SELECT q.query_id, c.store_id, c.product_id, c.date,
         sqrt(list_sum(list_transform(list_zip(q.embedding, c.embedding),
                       lambda t: (CAST(t[1] AS DOUBLE) - CAST(t[2] AS DOUBLE)) ** 2))) AS distance
  FROM vector_queries q JOIN cands c USING (store_id)
)
SELECT query_id, rank, store_id, product_id, date, distance FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY distance, product_id, date) AS INT) AS rank
  FROM pairs) WHERE rank <= 5
"""

SALES_TO_TEXT_SQL = over_current_sales("""
SELECT store_id, product_id, date,
  'Date: ' || strftime(date, '%Y-%m-%d') || ' | Product: ' || product_name || ' | Product ID: ' || product_id
  || ' | Category: ' || coalesce(category, 'N/A') || ' | Quantity Sold: ' || CAST(quantity_sold AS VARCHAR)
  || ' units | Revenue: ₹' || CAST(revenue AS VARCHAR) || ' | Stock Level: ' || coalesce(CAST(stock_level AS VARCHAR), 'N/A')
  || ' units remaining | Cost: ₹' || coalesce(CAST(cost AS VARCHAR), 'N/A') || ' per unit' AS text
FROM current_sales
""")

CHAT_HISTORY_SQL = """
SELECT store_id, session_id, position, sent_at, role, content FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY store_id, session_id ORDER BY sent_at, role, content) AS INT)
         AS position
  FROM chat_messages)
WHERE position <= 50
"""

ROUTE_INTENTS_SQL = """
WITH owners AS (SELECT DISTINCT owner_id FROM products),
m AS (
  SELECT store_id, session_id, sent_at, role, content, metadata.intent AS label,
         CASE WHEN role = 'user' THEN 0 ELSE 1 END AS ord
  FROM chat_messages),
nxt AS (
  SELECT u.store_id, u.session_id, u.sent_at, u.content,
    (SELECT a.label FROM m a WHERE a.role = 'assistant' AND a.store_id = u.store_id AND a.session_id = u.session_id
       AND (a.sent_at > u.sent_at OR (a.sent_at = u.sent_at AND a.ord > u.ord))
     ORDER BY a.sent_at, a.ord LIMIT 1) AS label
  FROM m u WHERE u.role = 'user')
SELECT n.store_id, n.session_id, n.sent_at,
  CASE WHEN o.owner_id IS NULL THEN 'marketplace'
       WHEN lower(n.content) LIKE '%register%' OR lower(n.content) LIKE '%add product%'
         OR lower(n.content) LIKE '%update stock%' OR lower(n.content) LIKE '%increase stock%'
         OR lower(n.content) LIKE '%decrease stock%' OR lower(n.content) LIKE '%new product%' THEN 'data'
       WHEN n.label IN ('data', 'ml', 'combined', 'unknown') THEN n.label
       ELSE 'combined' END AS intent
FROM nxt n LEFT JOIN owners o ON o.owner_id = n.store_id
"""
