"""Text columns and shared folders that several corpus operators use."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import shared_folder

# Words are runs of characters other than the six ASCII white-space characters.
GAPS = r"[\x20\x09-\x0D]+"
_BLANKS = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    """The words of ``text`` as an array; empty for null, empty or blank text."""
    trimmed = F.btrim(text, F.lit(_BLANKS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, GAPS)).otherwise(F.array().cast("array<string>"))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that losing an executor loses nothing."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def join_facts(rows: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has one row for each key, however many rows share a key.

    Keys with more than a thousandth of all rows are fewer than a thousand, so
    their facts go to all machines and their rows stay where they are.  The
    other rows are shuffled by key.
    """
    total = rows.count()
    busy = F.broadcast(rows.groupBy(*keys).count().where(F.col("count") * 1000 > total).select(*keys))
    spread = rows.join(busy, keys, "left_anti").join(facts, keys)
    return rows.join(F.broadcast(facts.join(busy, keys, "left_semi")), keys).unionByName(spread)
