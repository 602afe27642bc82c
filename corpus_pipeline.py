"""From raw documents to token ids: clean, remove near copies, hide secrets, mix the sources, encode.

Each stage takes all that the one before it kept. Its result is stored before the next one reads it, so a lost
executor or a failed stage never repeats more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, mixing, near_duplicates, quality, secrets
from tidewater.session import run_dir, table_path


def _packed(docs: DataFrame) -> DataFrame:
    """What the operators work on, with all columns but the text in one, so that none clashes with a result column."""
    return docs.select("doc_id", "source", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("carried"))


def _as_documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from packed rows, with the length that the changed text has."""
    length = lambda c: F.length("text").cast(docs.schema[c].dataType)
    value = lambda c: F.col("text") if c == "text" else length(c) if c == "n_chars" else F.col("carried")[c]
    return changed.select(*[value(c).alias(c) for c in docs.columns])


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines. Null and empty texts are rejected."""
    return _as_documents(quality.clean_documents(_packed(docs), with_text=True).where("kept"), docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies. Rows repeated as a whole count as copies too."""
    dropped = near_duplicates.group_near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return _as_documents(secrets.find_secrets(_packed(docs), secrets.learn_tagger(docs), redact=True), docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mixture in order: documents of small sources repeat, of large ones a part is taken."""
    return _as_documents(mixing.mix_documents(_packed(docs)), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document of the mixture."""
    return bpe.encode_documents(docs).drop("decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", clean),
    ("near duplicates", deduplicate),
    ("secrets", hide_secrets),
    ("mixture", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables and return the last one's result.

    Documents with a null or empty text go in the first stage. Of equal rows one stays. A null ``doc_id`` is allowed, a
    null ``source`` is a source of its own. Other columns, whatever their names, come back as they were; ``n_chars`` is
    the length of the text as it is after each stage.
    """
    docs, path = spark.read.parquet(table_path(sf_dir, "documents")), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
