"""From raw documents to tokenised training text, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
``run`` writes as Parquet and reads back as the next stage's documents.  The
first three return the columns of the documents.  Mixing adds ``mix_slot`` and
``mix_offset``, and the last stage passes them on: the order of the training
text is that of these columns, as stored files are not read back in order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import jobs, language, mixing, near_duplicates, pieces, quality, training
from ledgerflow.llm.groups import stored
from ledgerflow.session import table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language, and write the recognised language into ``lang``."""
    # Marked so that the optimizer does not copy the call into the filter: that would take
    # a second Python worker for every task.
    of = language.language_of(spark, language.language_samples(docs, F.lit(True))).asNondeterministic()
    found = docs.withColumn("lang", of(F.col("text"))["lang"])
    return found.filter(F.col("lang") != language.UNDETERMINED).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below the cut."""
    examples = training.labelled_texts(docs, table(spark, tables_dir, "labels"), "quality", F.lit(True), quality.TRAINING_ROWS)
    return docs.filter(quality.quality_score(spark, examples)(F.col("text")) >= jobs.QUALITY_CUT)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    found = near_duplicates.near_duplicates(docs.select("doc_id", "text"))
    return docs.join(found.filter(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's place in the order that keeps sources at their target weights."""
    return mixing.mix_sources(docs, jobs.MIX_WEIGHTS, jobs.MIX_OTHER)


def tokenised(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of each document with its place in the mix, checked by decoding them again."""
    coder = pieces.PieceCoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = docs.select("doc_id", "lang", "source", "mix_slot", "mix_offset", "text", coder.round_trip(F.col("text")).alias("coded"))
    # A literal word mark in a text decodes to a space, as it does in the library.
    same = F.col("coded.text") == F.translate(F.coalesce("text", F.lit("")), pieces.SPACE, " ")
    return coded.select("doc_id", "lang", "source", "mix_slot", "mix_offset", F.col("coded.ids").alias("token_ids"),
                        F.size("coded.ids").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("mixing", mixed),
    ("pieces", tokenised),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; every stage's output is stored."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
