"""Jobs over a folder of text tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.llm.cotraining import score_documents
from escrutinio.llm.decontaminate import benchmark_overlap
from escrutinio.llm.language import identify_languages
from escrutinio.llm.linechunks import drop_repeated_chunks
from escrutinio.llm.manifest import prove_rows, record_digest
from escrutinio.llm.neardup import near_duplicates
from escrutinio.llm.neighbours import nearest_neighbours
from escrutinio.llm.packing import pack_documents
from escrutinio.llm.pages import extract_main_text
from escrutinio.llm.quality import quality_rules
from escrutinio.llm.repeats import remove_repeats
from escrutinio.llm.resampling import resample_documents
from escrutinio.llm.tokencount import count_tokens
from escrutinio.sources.tables import read_table


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics, compression ratio and verdict of every document."""
    return quality_rules(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a benchmark item."""
    return benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document from its text and its metadata."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    return identify_languages(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    return pack_documents(read_table(spark, folder, "documents"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, threshold=0.85)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that another one holds first."""
    return drop_repeated_chunks(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document."""
    return count_tokens(read_table(spark, folder, "documents"))


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the digest of the rest."""
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept")


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, one tree per language.

    To show that a changed row is found, about every seventh document is checked
    as if its ``n_chars`` were one higher.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = [F.col(name) + 1 if name == "n_chars" else F.col(name) for name in columns]
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaf = record_digest([F.col(name) for name in columns])
    claimed = F.when(chosen, record_digest(altered)).otherwise(leaf)
    documents = read_table(spark, folder, "documents")
    return prove_rows(documents.select("doc_id", F.col("lang").alias("tree_name"), leaf.alias("leaf"), claimed.alias("claimed")))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn so that they resemble the benchmark texts."""
    return resample_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))
