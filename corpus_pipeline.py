"""From raw documents to packed training sequences.

Toxic documents go first, then lines that repeat in the corpus, then all but one document of each
group of near duplicates. What is left is mixed from its sources at target weights and packed into
sequences. Each stage is written to the shared working folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.line_dedup import drop_repeated_lines
from starledger.llm.mixing import mix_sources
from starledger.llm.near_dedup import near_duplicates
from starledger.llm.packing import pack, token_pieces
from starledger.llm.queries import END_ID, SEQUENCE_TOKENS, SOURCE_WEIGHTS, TOXIC_SCORE, documents, token_ranks, toxicity_model
from starledger.llm.toxicity import drop_toxic
from starledger.session import work_dir


def row_id() -> Column:
    """The document's id. Documents without one are told apart by their text, and come after the others."""
    return F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 1).bitwiseOR(F.lit(1 << 62)))


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text scores below the threshold for toxicity."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXIC_SCORE)


def held(docs: DataFrame) -> DataFrame:
    """The documents' text, source and ids, with all other columns in one, whatever their names."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    return docs.select(others, "doc_id", "text", *[c for c in docs.columns if c == "source"], row_id().alias("row"))


def released(rows: DataFrame, docs: DataFrame, **new: Column) -> DataFrame:
    """Rows made by `held`, with the columns of `docs` again, some of them with new values."""
    return rows.select(*[new.get(c, F.col("text") if c == "text" else F.col("others")[c]).alias(c) for c in docs.columns])


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that equal or resemble an earlier one. Those left without any line go."""
    left = drop_repeated_lines(held(docs)).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return released(left, docs, n_chars=F.length("text").cast("long"))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once if its row is repeated."""
    rows = held(docs)
    first = near_duplicates(rows, "row").where("row = component_id").select("row")
    return released(rows.join(first, "row", "left_semi").dropDuplicates(["row", "text"]), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: some not at all, some several times."""
    rows = held(docs)
    mixed = mix_sources(rows, lambda place: SOURCE_WEIGHTS[place % len(SOURCE_WEIGHTS)], id_col="row")
    repeats = mixed.where("repeats > 0").groupBy("row").agg(F.max("repeats").alias("repeats"))
    taken = rows.join(repeats, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("repeats"))))
    return released(taken, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    packed = pack(token_pieces(docs, token_ranks(), SEQUENCE_TOKENS, END_ID), SEQUENCE_TOKENS)
    return packed.select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_near_duplicate),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the packed pieces."""
    docs, folder = documents(spark, sf_dir), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
