"""Prepare documents for training a language model, stage by stage.

Each stage takes (spark, documents, folder of tables) and returns the documents
that it keeps, as it leaves them.  `run` writes each stage's result as Parquet
and gives it to the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import language, mixing, near_copies, pieces, secret_scan
from canopy.llm.queries import WORDS
from canopy.session import WorkTables, read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set each document's language to the one found in its text; documents without letters go.

    If no document is labelled, there is nothing to learn from, and `lang` stays as it is.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(COLUMNS)
    found = language.identify(docs, model, name="found")
    return found.filter(F.col("found.lang") != language.UNKNOWN).withColumn("lang", F.col("found.lang")).select(COLUMNS)


def number_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Give each row a number of its own (`row`), as doc_id can be null or repeated; written, so that it stays."""
    return WorkTables(spark, "numbered-documents").keep(docs.withColumn("row", F.monotonically_increasing_id()))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document, by doc_id, of each group that shares 80% of its five-word shingles."""
    docs = number_rows(spark, docs)
    groups = near_copies.group(docs, shingle=5, percent=80, key="row").join(docs.select("row", "doc_id"), "row")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    firsts = groups.groupBy("component_id").agg(F.min_by("row", place).alias("row"))
    return docs.join(firsts, "row", "left_semi").select(COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources wants it: not at all, once or twice."""
    docs = number_rows(spark, docs)
    place = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    wanted = mixing.mix(docs, F.regexp_count("text", F.lit(WORDS)), key="row", place=place)
    return docs.join(wanted.filter("copies > 0").select("row", "copies"), "row").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids that a model is trained on."""
    encoded = pieces.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("language", identify_languages),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    done = None
    for name, stage in STAGES:
        tables = WorkTables(spark, f"corpus-{name.replace(' ', '-')}")
        docs = tables.keep(stage(spark, docs, folder))
        if done:
            done.drop()
        done = tables
    return docs
