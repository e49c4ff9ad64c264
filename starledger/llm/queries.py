"""The operators of this package over a folder of tables, with the settings meant for whole corpora."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.exact_dedup import exact_duplicates, one_space
from starledger.llm.fill_in_middle import fill_in_middle, restored
from starledger.llm.jaccard_join import similar_documents
from starledger.llm.line_dedup import drop_repeated_lines
from starledger.llm.mixing import mix_sources
from starledger.llm.near_dedup import near_duplicates
from starledger.llm.neighbours import edited_fingerprints
from starledger.llm.packing import pack, token_pieces
from starledger.llm.personal_data import KINDS, learn_field, personal_data
from starledger.llm.repeated_passages import drop_repeated_passages
from starledger.llm.repeated_spans import drop_repeated_spans
from starledger.llm.toxicity import labelled_texts, learn, toxicity_scores

SEQUENCE_TOKENS = 1024
END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
TOXIC_SCORE = 0.7
MIDDLE_SEED = 42


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def token_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of at most 1024 tokens: where each piece lies."""
    packed = pack(token_pieces(documents(spark, folder), token_ranks(), SEQUENCE_TOKENS, END_ID), SEQUENCE_TOKENS)
    return packed.select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources at their target weights takes."""
    mixed = mix_sources(documents(spark, folder), lambda place: SOURCE_WEIGHTS[place % len(SOURCE_WEIGHTS)])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the copy that stays, texts being equal up to the kind and length of white space."""
    # The hash travels with the id, so that rows with a missing or repeated id need no join to get it back.
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.sha2(one_space(F.col("text")), 256).alias("text_sha256"))
    found = exact_duplicates(documents(spark, folder).select(row.alias("row"), "text"), "row")
    return found.select("row.doc_id", F.col("keep_id.doc_id").alias("keep_id"), "group_size", "kept", "row.text_sha256")


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, folder: str):
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return learn(labelled_texts(documents(spark, folder), labels.where(~held_out())))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from labels outside the held-out third."""
    scored = toxicity_scores(documents(spark, folder), toxicity_model(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The connected group of near duplicates of every document."""
    return near_duplicates(documents(spark, folder)).select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how alike they are."""
    return edited_fingerprints(documents(spark, folder))


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that equal or resemble an earlier line of the corpus."""
    return drop_repeated_lines(documents(spark, folder)).select("doc_id", "n_lines", "n_removed", "text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur elsewhere."""
    left = drop_repeated_passages(documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere."""
    left = drop_repeated_spans(documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data: counts by kind, and the places."""
    docs = documents(spark, folder)
    found = personal_data(docs, learn_field(docs))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    joined = {c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",") for c in ("base", "spans")}
    return found.select("doc_id", *counts, F.sha2(joined["base"], 256).alias("base_sha256"), joined["spans"].alias("spans"))


def middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """The fill-in-the-middle example of every document, as its hash beside that of the text rebuilt from it."""
    made = fill_in_middle(documents(spark, folder), MIDDLE_SEED)
    hashes = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *hashes)


def shingle_links(spark: SparkSession, folder: str) -> DataFrame:
    """The connected group of every document, under links of at least 80% common word shingles."""
    return similar_documents(documents(spark, folder))
