"""From raw documents to a training mix, stage by stage.

Each stage takes the documents that the one before it kept.  Stages are
written to the shared folder, so a lost machine costs one stage at most and
later stages never compute earlier ones again.

Documents come out as they went in, whatever columns they have; the mix adds
virtual_finish.  Null and empty texts leave with the first stage, which finds
no language in them.  Rows that share a doc_id are one document: they stay or
go together, and the mix counts each.  An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.llm.decontamination import without_benchmark
from mercato.llm.language_id import in_known_language
from mercato.llm.mixing import mixed_documents
from mercato.llm.near_copies import without_near_copies
from mercato.llm.shared import new_folder
from mercato.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the model knows; texts without letters go."""
    return in_known_language(docs)


def deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs, shingle_words=3, max_bits=2)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents in order of virtual finish time, repeated as the targets ask."""
    return mixed_documents(docs)


STAGES = [("language", identified), ("near copies", deduplicated), ("benchmark", decontaminated), ("mix", mixed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
