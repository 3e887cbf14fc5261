"""Jobs over the corpus tables under one folder.

Each reads whole tables, applies one operator with production settings and
returns one row per document, piece, vector or hit, with digests in the place
of long texts. ``root`` may be any path or URI that Spark can read.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.byte_pairs import decode_tokens, encode_tokens
from fleetlens.llm.exact_duplicates import exact_duplicates
from fleetlens.llm.hard_negatives import hard_negatives
from fleetlens.llm.license_scan import scan_licenses
from fleetlens.llm.packing import packed_sequences, token_pieces
from fleetlens.llm.periodic_runs import collapse_runs
from fleetlens.llm.personal_data import find_personal_data
from fleetlens.llm.repeats import remove_repeats, repeated_word_passages
from fleetlens.llm.sharding import mixed_shards
from fleetlens.llm.simhash import near_duplicates, with_fingerprint
from fleetlens.llm.toxicity import score_toxicity, train_toxicity
from fleetlens.llm.vector_duplicates import near_duplicate_vectors
from fleetlens.llm.vector_search import largest_inner_products

SHARDS = 40
SEQUENCE = 2048
REPEATED_BYTES = 400
#: Personal data that patterns and checksums settle without context.
SETTLED = ("email", "ip", "card", "phone")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")


def _utf8(text: str = "text") -> Column:
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def corpus_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into 40 shards that hold equal numbers of rows and
    the corpus' mixture of sources."""
    rows = _documents(spark, root).select("doc_id", "source", (F.length(_utf8()) + 16).cast("long").alias("size"), F.crc32(_utf8()).alias("text_crc32"))
    return mixed_shards(rows, SHARDS).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def corpus_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into as few sequences of 2048 tokens as possible."""
    docs = _documents(spark, root).select("doc_id", "text")
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json", tokenizers), length=SEQUENCE)
    return packed_sequences(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), SEQUENCE)


def corpus_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents into byte-pair tokens and decode them again."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    rows = decode_tokens(encode_tokens(_documents(spark, root).select("doc_id", "text"), ranks), ranks)
    return rows.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents for toxicity. A fifth of the labels, chosen by
    document id, is held out of training to measure accuracy on."""
    docs = _documents(spark, root).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic").where(~held_out))
    rows = score_toxicity(docs, model)
    return rows.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages")
    )


def duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Group all embeddings that are linked by a cosine of 0.9 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")).drop("embedding")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in each document: how many, which covers its template
    best, and where all of them are."""
    rows = scan_licenses(_documents(spark, root).select("doc_id", "text"))
    best = F.array_max(F.transform("licenses", lambda x: F.struct(x["coverage"].alias("coverage"), x["license"].alias("license"))))
    return rows.select("doc_id", F.size("licenses").alias("n_licenses"), best["license"].alias("license"), best["coverage"].alias("coverage"), "licenses")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Cut every passage of 400 bytes or more that occurs twice in the corpus
    out of all documents. Repeated passages of over 50 words are counted too,
    since short words can make them less than 400 bytes."""
    docs = _documents(spark, root).select("doc_id", "text")
    passages = repeated_word_passages(docs, words=51)
    rows = remove_repeats(docs, length=REPEATED_BYTES)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    rows = rows.select(
        "doc_id", F.length(_utf8()).cast("long").alias("n_bytes"), removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
    return rows.join(passages, "doc_id")


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose SimHash of three-word shingles links at two
    differing bits or fewer."""
    prints = with_fingerprint(_documents(spark, root).select("doc_id", "text")).select("doc_id", "fingerprint")
    return near_duplicates(prints).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "kept")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts by kind, and all places."""
    rows = find_personal_data(_documents(spark, root).select("doc_id", "text"))
    spans = F.col("personal_data")
    listed = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in SETTLED]
    settled = F.filter(spans, lambda s: s["kind"].isin(*SETTLED))
    return rows.select("doc_id", *counts, F.sha2(listed(settled), 256).alias("base_sha256"), listed(spans).alias("spans"))


def _whole_numbers(vector: str = "embedding") -> Column:
    """Components rounded down to 1/256, as whole numbers; null where they are
    not finite."""
    return F.transform(F.col(vector).cast("array<double>"), lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * 256)))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth
    embedding, over components rounded down to 1/256."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", _whole_numbers().alias("embedding"))
    return largest_inner_products(vectors, F.col("vec_id") % 50 == 0, 5)


def identical_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose texts are equal but for white space. The half
    with smaller numbers counts as the corpus, the rest as new."""
    docs = _documents(spark, root).select("doc_id", "text")
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    rows = exact_duplicates(docs, F.col("doc_id") <= F.lit(middle))
    return rows.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("text_digest")).alias("text_sha256"))


def repeating_documents(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each of ``docs``: how many, the longest one,
    and digests of all runs and of the text that keeps one period of each."""
    rows = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    rows = rows.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return rows.select(
        "doc_id",
        "n_runs",
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Ten hard negatives for each of the five best positives of every
    hundredth vector, over components rounded down to 1/256."""
    found = hard_negatives(vectors.select("vec_id", _whole_numbers().cast("array<double>").alias("embedding"), "label"), F.col("vec_id") % 100 == 0)
    scores = {c: F.col(c).cast("long") for c in ("positive_score", "negative_score")}
    return found.withColumns(scores).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
