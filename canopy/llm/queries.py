"""Each operator of this package over its whole table, with production settings."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import chat, fingerprints, language, lexical_search, line_quality, merkle, mixing, near_copies, ngram_join, pieces, repeated_units, secret_scan, top_k
from canopy.session import WorkTables, read_table


def _fold(count: int):
    """A repeatable fold of each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, by a model that never saw the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", _fold(4) == 2)
    model = language.train(docs.filter(~F.col("held_out")))
    found = language.identify(docs.select("doc_id", "held_out", "text"), model)
    return found.select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", "language.spans"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding, by inner product on a grid of 1/1024."""
    vectors = top_k.grid_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding", 1024)
    return top_k.search(vectors.filter(F.col("vec_id") % 100 == 0), vectors, 10)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = pieces.encode(read_table(spark, folder, "documents").select("doc_id", "text"), model, decoded="decoded")
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the patterns' finds, a digest of them, and all spans."""
    docs = secret_scan.scan(read_table(spark, folder, "documents").select("doc_id", "text"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return docs.select(
        "doc_id",
        of_kind("assign").alias("n_assign"),
        of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"),
        F.sha2(written(F.filter("secrets", lambda s: s["kind"] != "named")), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


WORDS = r"[^\x20\x09-\x0D]+"


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, at weights 5, 2 and 1 and half as much again in all."""
    size = F.regexp_count("text", F.lit(WORDS))
    return mixing.mix(read_table(spark, folder, "documents"), size).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that never saw the labels of the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", _fold(5) == 0)
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    model = line_quality.train(docs.filter(~F.col("held_out")).join(labels, "doc_id"))
    scored = line_quality.score(docs, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80% of their word pairs; the smallest id of each group is kept."""
    groups = near_copies.group(read_table(spark, folder, "documents"), shingle=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Format conversations with the default template, and sum up what can be read back from the result."""
    template = chat.ChatTemplate()
    chats = chat.format_chats(turns, template).withColumns(
        {"turns": chat.read_turns(F.col("formatted"), template), "learned": chat.read_learned(F.col("segments"))}
    )
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "first_fault",
    )


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Compare the fingerprint of each text with those of its edited version and of another document.

    Takes doc_id, text, edited_text and next_id, the doc_id of the other document.
    """
    digests = {"text": "fingerprint", "edited_text": "edited_fingerprint"}
    docs = docs.select(
        "doc_id",
        "next_id",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited_text", F.lit("")), 256).alias("edited_sha256"),
        *digests,
    )
    docs = WorkTables(docs.sparkSession, "fingerprints").keep(fingerprints.fingerprint(docs, digests).drop(*digests))
    others = docs.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    pairs = {"near_edited": ("fingerprint", "edited_fingerprint"), "near_next": ("fingerprint", "next_fingerprint")}
    return fingerprints.likeness(docs.join(others, "next_id", "left"), pairs).drop("next_fingerprint", "next_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the long passages that an earlier document, or its own text, had before."""
    return repeated_units.remove_passages(read_table(spark, folder, "documents").select("doc_id", "text"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove that every document belongs to the dataset, and that lower-casing a fifth of them shows.

    That fifth claims the digest of its text in lower case (A to Z only) instead of its own.
    """
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    claimed = F.when(_fold(5) == 0, merkle.row_digest([*fields, lowered]))
    docs = read_table(spark, folder, "documents")
    docs = docs.select("doc_id", "source", merkle.row_digest([*fields, F.col("text")]).alias("leaf"), claimed.alias("claimed"))
    proven = merkle.manifest(docs, group="source", order="doc_id")
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    proven = proven.withColumn("folded_root", merkle.fold(F.coalesce("claimed", "leaf"), F.col("proof")))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that look most like each benchmark item, to find where the corpus holds its test data."""
    return lexical_search.search(read_table(spark, folder, "benchmark"), read_table(spark, folder, "documents"), 20)


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 85% or more of their four-word n-grams."""
    return ngram_join.join(read_table(spark, folder, "documents"), ngram=4, percent=85)
