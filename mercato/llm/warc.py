"""WARC archives of web pages, and one ordered capture index over all of them.

Archives are written and read with Spark's text format, a record a row, so
they can lie in any store that Spark reaches and lost tasks are repeated
without harm.  A page whose content another page already has is written as a
revisit without the content.  Reading an archive gives a run of captures
sorted by URL key and time; runs are merged into one ordered index.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from mercato.llm.shared import new_folder

VERSION = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = "url_key string, fetched_at string, page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
ORDER = ["url_key", "fetched_at", "page_id"]


def url_key(url: Column) -> Column:
    """Sort key of an address: host labels reversed, then path and query; lower case, no scheme, ``www.`` or fragment."""
    plain = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z]+://(www\.)?|#.*$", "")
    host = F.regexp_extract(plain, r"^[^/?]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.substr(plain, F.length(host) + 1))


def mark_revisits(pages: DataFrame, smallest_shared: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) with refers_to, the page whose response holds the same content.

    Of pages with equal content of at least ``smallest_shared`` bytes that
    with the largest page_id holds it; its own refers_to is null.
    """
    content = F.coalesce(F.col("html"), F.lit(""))
    digests = pages.select("page_id", F.sha1(content).alias("digest"), F.octet_length(content).alias("size"))
    shared = digests.where(F.col("size") >= smallest_shared)
    holders = shared.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("low")).where("low < refers_to")
    revisits = shared.join(holders, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()
    return pages.select("page_id", "url", content.alias("html")).join(revisits, "page_id", "left")


def _header(fields: dict[str, object]) -> str:
    return "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None) + "\r\n"


def warc_record(page_id: int, url: str, html: bytes, refers_to: int | None, fetched_at: str) -> str:
    """One response or revisit record, without its version line's repetition at the end."""
    reply = "HTTP/1.1 200 OK\r\n" + _header({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(html)})
    block = reply.encode() + (html if refers_to is None else b"")
    head = _header({
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "WARC-Target-URI": " ".join(url.split()), "WARC-Date": fetched_at,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(html).digest()).decode(),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)})
    return VERSION + head + block.decode()


def write_archives(pages: DataFrame, folder: str, fetched_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages`` (page_id, url, html, refers_to) into compressed archives in ``folder``.

    ``fetched_at`` is the crawl's date; a column of that name takes precedence.
    """
    date = F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss'Z'") if "fetched_at" in pages.columns else F.lit(fetched_at)

    @pandas_udf("string")
    def records(ids: pd.Series, urls: pd.Series, htmls: pd.Series, targets: pd.Series, dates: pd.Series) -> pd.Series:
        return pd.Series([warc_record(i, u, h, None if pd.isna(r) else int(r), d) for i, u, h, r, d in zip(
            ids, urls, htmls, targets, dates)], dtype=object)

    rows = pages.select(records("page_id", F.coalesce("url", F.lit("")), F.col("html").cast("binary"), "refers_to", date))
    rows.write.text(folder, compression="gzip", lineSep=RECORD_END)


def parse_record(record: bytes) -> tuple:
    """(fetched_at, page_id, url, payload_bytes, payload_digest, record_type, refers_to) of one whole record.

    The digest of a response is taken from its content.
    """
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n") if ": " in line)
    reply, _, payload = block.partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]
    size = int(reply.decode().rpartition("Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response":
        payload = payload[:size]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    page, target = (int(v[len("<urn:page:"):-1]) if v else None for v in (fields["WARC-Record-ID"], fields.get("WARC-Refers-To")))
    return fields["WARC-Date"], page, fields.get("WARC-Target-URI", ""), size, digest, kind, target


def whole_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Put archive text that was split at every version line together again, by the lengths in the headers."""
    record, missing = b"", 0
    for piece in pieces:
        if missing > 0:  # the version line stood inside the content
            record += VERSION.encode() + piece
            missing -= len(VERSION) + len(piece)
        elif piece:
            record = piece
            head, _, block = piece.partition(b"\r\n\r\n")
            length = int(head.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0])
            missing = length - len(block)
        if record and missing <= 0:
            yield record
            record = b""


def read_archives(spark, folder: str) -> DataFrame:
    """The captures in the archives of ``folder``; each task's run is sorted by URL key, time and page_id."""

    def captures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["fetched_at", "page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        rows = []
        for record in whole_records(piece for batch in batches for piece in batch["value"]):
            rows.append(parse_record(record))
            if len(rows) == 10_000:
                yield pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})
                rows = []
        yield pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64", "page_id": "int64", "payload_bytes": "int64"})

    text = spark.read.text(folder, lineSep=VERSION).select(F.col("value").cast("binary"))
    schema = CAPTURE.removeprefix("url_key string, ")
    return text.mapInPandas(captures, schema).select(url_key(F.col("url")).alias("url_key"), "*").sortWithinPartitions(*ORDER)


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so a new head replays one path only."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [0] * max(len(runs), 1)
        self.losers[0] = self._play(1) if runs else 0

    def _before(self, a: int, b: int) -> bool:
        one, other = self.heads[a], self.heads[b]
        return other is None or (one is not None and (one, a) < (other, b))

    def _play(self, node: int) -> int:
        """Fill the tree below ``node`` and return the winner; leaves are the runs."""
        if node >= len(self.runs):
            return node - len(self.runs)
        a, b = self._play(2 * node), self._play(2 * node + 1)
        winner, self.losers[node] = (a, b) if self._before(a, b) else (b, a)
        return winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (head := self.heads[winner := self.losers[0]]) is not None:
            yield head
            self.heads[winner] = next(self.runs[winner], None)
            node = (winner + len(self.runs)) // 2
            while node:
                if self._before(self.losers[node], winner):
                    self.losers[node], winner = winner, self.losers[node]
                node //= 2
            self.losers[0] = winner


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge the sorted runs (one a value of run) into one table that is ordered by URL key, time and page_id.

    Spark deals out ranges of the key; within a range each run's captures are
    in order already and are merged by a loser tree.  The order of partitions
    and of rows in them is the global order.
    """
    names = [field.split()[0] for field in CAPTURE.split(", ")]

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = pd.concat([*batches, pd.DataFrame(columns=["run"])], ignore_index=True)
        runs = []
        for _, own in whole.groupby("run", sort=True):
            keys = list(zip(*(own[k] for k in ORDER), own.index))
            runs.append(iter(keys if all(a <= b for a, b in zip(keys, keys[1:])) else sorted(keys)))
        order = [key[-1] for key in LoserTree(runs)]
        if order:
            yield whole.loc[order, names].astype({"refers_to": "Int64"})

    return runs.repartitionByRange(*ORDER).mapInPandas(merge, CAPTURE)


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write all ``pages`` to archives, read them back and return the merged capture index.

    Without a ``folder`` the archives go to a new one in the shared folder.
    Returns page_id, payload_bytes, payload_digest, record_type, refers_to,
    url_key and fetched_at in order of the last two.  Null pages are empty
    ones; rows without a page_id cannot be named by a record and are left
    out.
    """
    spark = pages.sparkSession
    folder = folder or new_folder(spark, "archives")
    write_archives(mark_revisits(pages.where("page_id is not null")), folder)
    sorted_runs = new_folder(spark, "capture-runs")
    read_archives(spark, folder).withColumn("run", F.spark_partition_id()).write.parquet(sorted_runs)
    return merge_runs(spark.read.parquet(sorted_runs)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "fetched_at")
