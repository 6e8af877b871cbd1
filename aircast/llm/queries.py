"""Jobs over a folder of tables: each takes ``(spark, root)`` and applies one corpus operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm.centroids import cluster_vectors
from aircast.llm.codes import compress_vectors
from aircast.llm.jaccard import similar_documents
from aircast.llm.language import fit_languages, identify_language
from aircast.llm.licences import scan_licences
from aircast.llm.mixing import mix_sources, word_count
from aircast.llm.neighbours import nearest
from aircast.llm.packing import pack_documents
from aircast.llm.quality import MIN_SCORE, fit_quality, score_quality
from aircast.llm.rules import apply_rules
from aircast.llm.secrets import fit_secrets, pattern_findings, scan_secrets
from aircast.llm.shards import write_shards
from aircast.llm.storage import written
from aircast.llm.warc import read_archive, write_archive
from aircast.session import read_table

#: Capture date of pages that come without one.
CAPTURED = "2024-01-01T00:00:00Z"


def fold(folds: int) -> Column:
    """A document's fold, from 0, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How good each text is, learned on four fifths of the labelled documents; the last fifth is held out."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = fit_quality(docs, labels.where(fold(5) != 0))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def token_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token ids in training order, and where each sequence is."""
    return write_shards(read_table(spark, root, "documents"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics of every text and whether it passes them."""
    judged = apply_rules(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "labels"))
    return judged.drop("text")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word runs."""
    return similar_documents(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document goes in training sequences of several lengths, measured in words."""
    return pack_documents(read_table(spark, root, "documents"), word_count(F.col("text")))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every text, learned on three quarters of the documents; the last quarter is held out."""
    docs = read_table(spark, root, "documents")
    model = fit_languages(docs.where(fold(4) != 2))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of the sources by weight takes of each document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return mix_sources(docs, F.array("source")).select("doc_id", "size", "source_size", "target", "taken")


def licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document states."""
    return scan_licences(read_table(spark, root, "documents"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives and read back through their index."""
    directory = write_archive(read_table(spark, root, "pages"), CAPTURED)
    return read_archive(directory).drop("url", "payload")


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, tokens and keys in every text: counts by pattern, and where all findings are."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = scan_secrets(docs, fit_secrets(pattern_findings(docs)))
    base = F.filter("findings", lambda f: f["kind"] != "learned")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """A short code for every vector, its error, and the error of all vectors with the same label."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "label", "embedding")
    coded = written(compress_vectors(vectors), "coded-vectors")
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return (coded.join(errors, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", "codebooks_sha256"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of all vectors, with how closely they fit."""
    return cluster_vectors(read_table(spark, root, "embeddings"))
