"""Turn raw documents into a deduplicated, mixed and encoded training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage
before it kept.  ``run`` writes every stage's result to the shared checkpoint
folder and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.lexicon import encode_and_decode
from shelfwise.llm.line_dedup import drop_repeated_lines
from shelfwise.llm.minhash import near_duplicates
from shelfwise.llm.mixing import WORD, mixed_documents
from shelfwise.llm.tables import numbered
from shelfwise.llm.toxicity import THRESHOLD, fit_toxicity, toxicity_score
from shelfwise.session import checkpoint_dir
from shelfwise.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    score = toxicity_score(fit_toxicity(docs, read_table(spark, sf_dir, "labels")))
    return docs.select(*COLUMNS).where(score(F.col("text")) < THRESHOLD)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document already has."""
    rows = numbered(docs.select(*COLUMNS)).withColumn("doc_id", F.struct("doc_id", "row_key"))
    return drop_repeated_lines(rows.select(*COLUMNS)).withColumn("doc_id", F.col("doc_id.doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near-duplicates: a single row, by id if it has one.

    Rows are known by their id and a hash of their content, so the texts need
    not be stored again.  Documents without words all stay.
    """
    key = ["id", "version"]
    rows = docs.select(*COLUMNS, F.coalesce("doc_id", F.lit(0)).alias("id"),
                       F.xxhash64(*COLUMNS).alias("version"))
    has_words = F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    worded = rows.where(has_words)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), *key)
    kept = (near_duplicates(worded.select(order.alias("doc_id"), "text")).where("kept")
            .select("doc_id.id", "doc_id.version"))
    return (worded.dropDuplicates(key).join(kept, key, "left_semi").select(*COLUMNS)
            .union(rows.where(~has_words).select(*COLUMNS)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks."""
    return mixed_documents(docs.select(*COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text they decode to checked against it."""
    return encode_and_decode(docs).select(
        "doc_id", "ids", F.size("ids").alias("n_tokens"), F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
