"""Corpus jobs over the stored tables: each takes a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.llm.collocations import collocations
from mercato.llm.decontamination import contaminated_documents
from mercato.llm.fingerprints import edit_fingerprints
from mercato.llm.html_text import page_texts
from mercato.llm.language_id import in_training_part, with_language
from mercato.llm.licenses import document_licenses
from mercato.llm.mixing import mixing_plan
from mercato.llm.near_copies import near_copy_groups
from mercato.llm.toxicity import toxicity_scores
from mercato.llm.vector_codes import compressed_vectors
from mercato.llm.warc import archive_pages
from mercato.sources.tables import read_table


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document states."""
    return document_licenses(read_table(spark, root, "documents"))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    return page_texts(read_table(spark, root, "pages"))


def archived_captures(spark: SparkSession, root: str) -> DataFrame:
    """Archive all web pages and index the archives."""
    return archive_pages(read_table(spark, root, "pages"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The near-copy group of each document."""
    return near_copy_groups(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return contaminated_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all sources by weight takes of each document."""
    return mixing_plan(read_table(spark, root, "documents"))


def fingerprint_report(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint, set against an edited text and the next document."""
    return edit_fingerprints(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, and whether the model was kept from learning from it."""
    found = with_language(read_table(spark, root, "documents").select("doc_id", "text", "lang"))
    return found.select("doc_id", (~in_training_part()).alias("held_out"), "lang_pred", "score")


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """A short code for each stored vector."""
    return compressed_vectors(read_table(spark, root, "embeddings"))


def phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations(read_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, and whether its label was kept from the model."""
    return toxicity_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
