"""URL filtering against dated block and allow lists.

List entries are dated: an entry for a domain holds from its date until the
next entry for that domain.  A capture is judged by the entries that held
when it was fetched, those of its own host before those of parent domains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Captures and intervals of one domain meet by month, so that long histories are not compared as a whole.
# A busy host's captures are dealt over this many parts, and its intervals go to each.
PARTS = 16


def host_of(url: Column) -> Column:
    """Lower-case host name of an http or https address, without user, port and final dot; else null."""
    host = F.regexp_extract(F.lower(url), r"^\s*https?://(?:[^/?#@]*@)?([^/?#:]+?)\.?(?::\d*)?(?:[/?#]|\s*$)", 1)
    return F.nullif(host, F.lit(""))


def domains_of(host: Column) -> Column:
    """A host and all its parent domains of two or more labels, nearest first."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                       lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries (domain, listed_at, verdict) into intervals (domain, verdict, valid_from, valid_until).

    An entry ends where the next one for its domain begins; the last has no
    end.  A null verdict takes the domain off the list from that date.  Of
    entries with the same domain and date the greatest verdict counts, null
    least.  Entries without domain or date are left out.
    """
    dated = (entries.where("domain is not null and listed_at is not null")
             .groupBy(F.lower("domain").alias("domain"), F.col("listed_at").alias("valid_from")).agg(F.max("verdict").alias("verdict")))
    following = F.lead("valid_from").over(Window.partitionBy("domain").orderBy("valid_from"))
    return dated.select("domain", "verdict", "valid_from", following.alias("valid_until")).where("verdict is not null")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture (page_id, url, fetched_at) by the list entries in force at its fetch time.

    Returns page_id, url, fetched_at, verdict, matched_domain and listed_at,
    one row for each row of ``captures``; the last three are null where no
    entry held.  A capture without host or fetch time is never matched.
    """
    intervals = validity_intervals(entries)
    fetched = captures.select("page_id", "url", "fetched_at")
    span = fetched.agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    months = F.sequence(F.trunc(F.greatest("valid_from", "first"), "month"),
                        F.trunc(F.least(F.coalesce("valid_until", "last"), "last"), "month"), F.expr("interval 1 month"))
    held = (intervals.join(F.broadcast(span), (F.col("valid_from") <= F.col("last")) & (
                F.col("valid_until").isNull() | (F.col("valid_until") > F.col("first"))))
            .select("domain", "verdict", "valid_from", "valid_until", F.explode(months).alias("month"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))))
    visits = fetched.groupBy("url", "fetched_at").agg(F.count("*").alias("n")).select(
        "url", "fetched_at", F.posexplode(domains_of(host_of(F.col("url")))).alias("distance", "domain"),
        F.trunc("fetched_at", "month").alias("month"), F.pmod(F.xxhash64("url", "fetched_at"), F.lit(PARTS)).cast("int").alias("part"))
    in_force = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("fetched_at") < F.col("valid_until")))
    nearest = (visits.join(held, ["domain", "month", "part"]).where(in_force)
               .groupBy("url", "fetched_at").agg(F.min_by(F.struct("verdict", "domain", "valid_from"), "distance").alias("entry")))
    return fetched.join(nearest, ["url", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", F.col("entry.verdict").alias("verdict"),
        F.col("entry.domain").alias("matched_domain"), F.col("entry.valid_from").alias("listed_at"))
