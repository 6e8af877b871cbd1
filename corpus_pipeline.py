"""From raw documents to packed training sequences.

``run(spark, root)`` applies every stage of ``STAGES`` to the ``documents``
table below ``root``.  Each stage takes all that the one before it kept, and its
result is written to the shared folder, so a lost executor or a failed later
stage does not repeat it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm.jaccard import similar_documents
from aircast.llm.mixing import mix_sources, word_count
from aircast.llm.packing import pack_documents
from aircast.llm.quality import MIN_SCORE, fit_quality, score_quality
from aircast.llm.rules import apply_rules
from aircast.llm.storage import written
from aircast.session import read_table


def classify(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that the quality classifier, trained on the labelled ones, takes for good."""
    model = fit_quality(docs, read_table(spark, root, "labels"))
    return score_quality(docs, model, score_column="_score").where(F.col("_score") >= MIN_SCORE).select(docs.columns)


def check_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that pass the quality rules.

    The rules learn from the whole table: of the labelled poor documents hardly any are left in ``docs``.
    """
    judged = apply_rules(docs, read_table(spark, root, "labels"), labelled=read_table(spark, root, "documents"))
    return judged.where("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document of the smallest id of every group of similar ones."""
    groups = similar_documents(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and leave out documents so that the sources meet their target weights.

    A document of which the mix wants a part stays whole; there is at most one in a source.
    """
    mixed = mix_sources(docs, F.array("source"))
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    return (mixed.where("taken > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document in training sequences of the permitted lengths, measured in words."""
    return pack_documents(docs, word_count(F.col("text")))


STAGES = [
    ("quality classifier", classify),
    ("quality rules", check_rules),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``root`` and return where each document is packed."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
