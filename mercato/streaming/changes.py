"""Tables that streams keep current, stored as the changed rows of each micro-batch."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class ChangeTable:
    """One row a key; a batch adds only the rows that it changes.

    Each write goes to a new folder named by the batch.  A batch that runs
    again after a failure writes another folder, of which the first complete
    one counts, so nothing is overwritten and no batch is applied twice.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: tuple[str, ...]

    def _folders(self, before: int | None) -> list[str]:
        """The complete folder of each batch before the given one."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found: dict[int, str] = {}
        for done in files.globStatus(self.spark._jvm.org.apache.hadoop.fs.Path(path, "batch-*/_SUCCESS")) or []:
            folder = done.getPath().getParent()
            batch = int(folder.getName().split("-")[1])
            if before is None or batch < before:
                found[batch] = min(str(folder), found.get(batch, str(folder)))
        return list(found.values())

    def changes(self, before: int | None = None) -> DataFrame:
        """All rows ever written, with their batch and whether they were removed in it."""
        schema = f"{self.schema}, batch long, removed boolean"
        folders = self._folders(before)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def current(self, before: int | None = None, first: DataFrame | None = None) -> DataFrame:
        """The table as the batches before the given one left it; ``first`` is what it held at the start."""
        rows = self.changes(before)
        names = [c for c in rows.columns if c not in ("batch", "removed")]
        if first is not None:
            rows = first.select(*names, F.lit(-1).cast("long").alias("batch"), F.lit(False).alias("removed")).unionByName(rows)
        last = rows.groupBy(*self.key).agg(F.max_by(F.struct(*[c for c in rows.columns if c not in self.key]), "batch").alias("last"))
        return last.where("not last.removed").select(*[F.col(c) if c in self.key else F.col(f"last.{c}") for c in names])

    def write(self, rows: DataFrame, batch: int, removed: DataFrame | None = None) -> None:
        """Save changed ``rows``, and the keys of ``removed`` ones."""
        changed = rows.withColumn("removed", F.lit(False))
        if removed is not None:
            changed = changed.unionByName(removed.select(*self.key).withColumn("removed", F.lit(True)), allowMissingColumns=True)
        changed.withColumn("batch", F.lit(batch).cast("long")).write.parquet(f"{self.folder}/batch-{batch:08d}-{uuid.uuid4().hex}")
