"""Alert and forecast-summary jobs over the stored tables.

The forecast summaries run over a deterministic stand-in forecast (each
series' recent quantities repeated over the horizon) so their arithmetic can
be checked exactly; ``mercato.plans.models`` runs the same summaries over
fitted models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import alerts, features
from mercato.plans.sales import alerts_of, over_current_sales, sales_of


def deviation_rule(spark: SparkSession, root: str, use_stock_rule: bool = True) -> DataFrame:
    return alerts.deviation_rule(sales_of(spark, root), use_stock_rule)


def classify_alerts(spark: SparkSession, root: str, use_stock_rule: bool = True) -> DataFrame:
    feats = features.anomaly_features(sales_of(spark, root))
    return alerts.classify_alerts(alerts.stand_in_scores(feats), use_stock_rule)


def list_alerts(spark: SparkSession, root: str, n: int = 100, severity: str | None = None) -> DataFrame:
    return alerts.list_alerts(alerts_of(spark, root), n, severity)


def alert_signals(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_signals(alerts_of(spark, root))


def clipped_stand_in(spark: SparkSession, root: str, horizon: int = 14) -> DataFrame:
    return alerts.clip_forecast(alerts.stand_in_forecast(sales_of(spark, root), horizon))


def clip_forecast(spark: SparkSession, root: str) -> DataFrame:
    return clipped_stand_in(spark, root)


def restock_plan(spark: SparkSession, root: str) -> DataFrame:
    return alerts.restock_plan(sales_of(spark, root), clipped_stand_in(spark, root))


def forecast_signals(spark: SparkSession, root: str) -> DataFrame:
    return alerts.forecast_signals(clipped_stand_in(spark, root))


def forecast_growth(spark: SparkSession, root: str) -> DataFrame:
    return alerts.forecast_growth(clipped_stand_in(spark, root))


def forecast_headline(spark: SparkSession, root: str) -> DataFrame:
    return alerts.forecast_headline(clipped_stand_in(spark, root))


# ---- reference SQL (DuckDB) over the same tables ----------------------------------------

LIST_ALERTS_SQL = """
SELECT store_id, position, product_id, date, product_name, severity, deviation_percent, anomaly_score, message,
       detected_at, acknowledged
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY detected_at DESC, product_id DESC, date DESC)
         AS INT) AS position
  FROM (SELECT DISTINCT * FROM alert_history))
WHERE position <= 100
"""

# The stand-in forecast: each series' last quantities repeated over 14 days, then clipped.
_CLIP_CTES = """
, s AS (
  SELECT store_id, product_id, date, quantity_sold,
         row_number() OVER (PARTITION BY store_id, product_id ORDER BY date DESC) AS rn,
         count(*) OVER (PARTITION BY store_id, product_id) AS n,
         max(date) OVER (PARTITION BY store_id, product_id) AS last_date
  FROM current_sales),
tail AS (SELECT *, least(n, 14) AS m, least(n, 14) - rn + 1 AS j FROM s WHERE rn <= 14 AND n >= 2),
heads AS (SELECT DISTINCT store_id, product_id, last_date, m FROM tail),
horizon AS (
  SELECT h.store_id, h.product_id, CAST(h.last_date + CAST(r.i AS INT) AS DATE) AS date, ((r.i - 1) % h.m) + 1 AS j
  FROM heads h CROSS JOIN range(1, 15) r(i)),
raw AS (
  SELECT h.store_id, h.product_id, h.date, CAST(t.quantity_sold AS DOUBLE) AS yhat
  FROM horizon h JOIN tail t ON h.store_id = t.store_id AND h.product_id = t.product_id AND h.j = t.j),
clip AS (SELECT *, avg(yhat) OVER (PARTITION BY store_id, product_id) AS mu FROM raw)
"""

_CLIPPED_SELECT = """
SELECT store_id, product_id, date,
  CAST(round(CAST(least(greatest(yhat, 0), 3 * greatest(1, mu)) AS DECIMAL(38,10)), 2) AS DOUBLE) AS predicted_sales,
  CAST(round(CAST(greatest(0.8 * yhat, 0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS lower_bound,
  CAST(round(CAST(greatest(1.2 * yhat, 0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS upper_bound
FROM clip
"""

CLIP_FORECAST_SQL = over_current_sales(_CLIP_CTES + _CLIPPED_SELECT)

DEVIATION_RULE_SQL = over_current_sales("""
, d AS (
  SELECT store_id, product_id, date, stock_level,
         avg(quantity_sold) OVER (PARTITION BY store_id, product_id) AS mu,
         100.0 * abs(quantity_sold - avg(quantity_sold) OVER (PARTITION BY store_id, product_id))
           / greatest(avg(quantity_sold) OVER (PARTITION BY store_id, product_id), 1.0) AS dev
  FROM current_sales)
SELECT store_id, product_id, date, CAST(round(CAST(mu AS DECIMAL(38,10)), 2) AS DOUBLE) AS average_quantity,
       CAST(round(CAST(dev AS DECIMAL(38,10)), 2) AS DOUBLE) AS deviation_percent,
       dev >= 120 OR coalesce(stock_level <= 5, false) AS flagged
FROM d
""")

def _over_clipped(select_sql: str) -> str:
    """A statement over the clipped stand-in forecast, available as the CTE ``clipped``."""
    return over_current_sales(_CLIP_CTES.rstrip() + ",\nclipped AS (" + _CLIPPED_SELECT + ")\n" + select_sql)


FORECAST_SIGNALS_SQL = _over_clipped("""
, x AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY date) AS k,
         count(*) OVER (PARTITION BY store_id, product_id) AS n, isodow(date) >= 6 AS we
  FROM clipped),
agg AS (
  SELECT store_id, product_id, sum(predicted_sales) AS total, avg(predicted_sales) AS mean,
    arg_min(date, (-predicted_sales, date)) AS peak_date, arg_min(date, (predicted_sales, date)) AS low_date,
    coalesce(avg(predicted_sales) FILTER (WHERE we), 0) AS weekend_mean,
    coalesce(avg(predicted_sales) FILTER (WHERE NOT we), 0) AS weekday_mean,
    coalesce(avg(predicted_sales) FILTER (WHERE k <= n // 2), 0) AS first_half,
    coalesce(avg(predicted_sales) FILTER (WHERE k > n // 2), 0) AS second_half,
    coalesce(stddev_samp(predicted_sales), 0) AS sd
  FROM x GROUP BY store_id, product_id),
t AS (SELECT *, 100.0 * (second_half - first_half) / greatest(first_half, 1) AS trend_raw,
             100.0 * sd / greatest(mean, 1) AS vol FROM agg)
SELECT store_id, product_id,
  CAST(round(CAST(total AS DECIMAL(38,10)), 1) AS DOUBLE) AS total, CAST(round(CAST(mean AS DECIMAL(38,10)), 1) AS DOUBLE) AS mean,
  peak_date, low_date,
  CAST(round(CAST(weekend_mean AS DECIMAL(38,10)), 1) AS DOUBLE) AS weekend_mean,
  CAST(round(CAST(weekday_mean AS DECIMAL(38,10)), 1) AS DOUBLE) AS weekday_mean,
  CAST(round(CAST(trend_raw AS DECIMAL(38,10)), 1) AS DOUBLE) AS trend_pct,
  CASE WHEN trend_raw > 5 THEN 'rising' WHEN trend_raw < -5 THEN 'falling' ELSE 'stable' END AS trend,
  CAST(round(CAST(vol AS DECIMAL(38,10)), 1) AS DOUBLE) AS volatility_pct
FROM t
""")

FORECAST_GROWTH_SQL = _over_clipped("""
, agg AS (
  SELECT store_id, product_id, sum(predicted_sales) AS total, max(predicted_sales) AS peak,
         arg_min(predicted_sales, date) AS first_v, arg_max(predicted_sales, date) AS last_v
  FROM clipped WHERE predicted_sales > 0 GROUP BY store_id, product_id),
g AS (SELECT *, 100.0 * (last_v - first_v) / greatest(1, first_v) AS growth FROM agg)
SELECT store_id, product_id, total, peak, CAST(round(CAST(growth AS DECIMAL(38,10)), 1) AS DOUBLE) AS growth_pct,
  CASE WHEN growth > 10 THEN 'increasing' WHEN growth < -10 THEN 'decreasing' ELSE 'stable' END AS label
FROM g
""")

FORECAST_HEADLINE_SQL = _over_clipped("""
SELECT store_id, product_id, avg(predicted_sales) AS mean,
  arg_min(date, (-predicted_sales, date)) AS peak_date,
  CASE WHEN arg_max(predicted_sales, date) > arg_min(predicted_sales, date) THEN 'increase' ELSE 'decrease' END
    AS direction
FROM clipped GROUP BY store_id, product_id
""")

CLASSIFY_ALERTS_SQL = over_current_sales("""
, f AS (
  SELECT store_id, product_id, date, product_name, stock_level, CAST(quantity_sold AS DOUBLE) AS q,
    ((((CAST(date - DATE '1970-01-01' AS DOUBLE) + quantity_sold) % 100) + 100) % 100 - 10) / 100.0 AS score,
    avg(quantity_sold) OVER (PARTITION BY store_id, product_id) AS mu
  FROM current_sales),
d AS (SELECT *, 100.0 * abs(q - mu) / greatest(mu, 1.0) AS dev, coalesce(stock_level <= 5, false) AS low FROM f),
a AS (
  SELECT *, CASE WHEN dev >= 120 OR score < -0.05 OR (low AND dev >= 50) THEN 'critical' ELSE 'warning' END AS severity
  FROM d WHERE score < 0 OR dev >= 120 OR low)
SELECT store_id, product_id, date, product_name, q AS quantity_sold,
  CAST(round(CAST(mu AS DECIMAL(38,10)), 2) AS DOUBLE) AS average_quantity,
  CAST(round(CAST(dev AS DECIMAL(38,10)), 2) AS DOUBLE) AS deviation_percent,
  CAST(round(CAST(score AS DECIMAL(38,10)), 4) AS DOUBLE) AS anomaly_score,
  severity, stock_level,
  upper(severity) || ' ALERT: ''' || product_name || ''' sales '
    || CASE WHEN q > mu THEN 'increased' ELSE 'dropped' END || ' '
    || CAST(CAST(round(CAST(dev AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) || '% relative to normal.'
    || CASE WHEN low THEN ' Stock is critically low (' || CAST(stock_level AS VARCHAR) || ').' ELSE '' END AS message
FROM a
""")

ALERT_SIGNALS_SQL = """
WITH al AS (SELECT DISTINCT * FROM alert_history),
top AS (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY detected_at DESC, product_id DESC, date DESC) AS pos
  FROM al),
top50 AS (SELECT * FROM top WHERE pos <= 50)
SELECT store_id, product_id, count(*) FILTER (WHERE severity = 'critical') AS critical_count,
  count(*) FILTER (WHERE severity <> 'critical') AS warning_count,
  list(date ORDER BY pos)[1:3] AS latest_dates
FROM top50 GROUP BY store_id, product_id
UNION ALL
SELECT store_id, NULL, count(*) FILTER (WHERE severity = 'critical'), count(*) FILTER (WHERE severity <> 'critical'),
  CAST([] AS DATE[])
FROM top50 GROUP BY store_id
"""
