"""Reading the service's stored tables.

Each table is one Parquet dataset under a root folder, named after the table.
Reads are lazy: Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "upload_files", "sales_upload_rows", "catalog_upload_rows", "products", "catalog_changes",
    "stock_adjustments", "order_requests", "order_decisions", "chat_messages", "alert_history",
    "sales_vectors", "vector_queries",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


@dataclass
class Tables:
    """Lazy handle on every table under ``root``."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
