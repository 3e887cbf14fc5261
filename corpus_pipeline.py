"""From raw documents to packed training sequences.

``run(spark, root)`` takes the documents under ``root`` through all stages.
Each stage works on all that the one before it kept; its result is written as
Parquet to the session's shared folder and read again, so a lost executor
costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.jobs import REPEATED_BYTES, SEQUENCE, tokenizer_file
from fleetlens.llm.packing import packed_sequences, token_pieces
from fleetlens.llm.personal_data import mask_personal_data
from fleetlens.llm.repeats import remove_repeated_words, remove_repeats
from fleetlens.llm.simhash import near_duplicates, with_fingerprint
from fleetlens.llm.storage import settle
from fleetlens.llm.toxicity import score_toxicity, train_toxicity


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the changed text."""
    if "n_chars" in changed.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast("long"))
    return changed.select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = train_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates(with_fingerprint(docs)).where("kept").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages out that other documents or the same one repeat: those of
    over 50 words, and long ones of fewer words."""
    docs = settle(_like(docs, remove_repeated_words(docs, words=51)), "without-repeated-words")
    rows = remove_repeats(docs, length=REPEATED_BYTES, whole_characters=True)
    text = F.when(F.size("removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return _like(docs, rows.withColumn("text", text))


def mask_private(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    return _like(docs, mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokens of all documents, and their places in sequences of 2048."""
    pieces = token_pieces(docs.select("doc_id", "text"), tokenizer_file("word_bpe_49k.json"), length=SEQUENCE)
    return packed_sequences(pieces, SEQUENCE)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
