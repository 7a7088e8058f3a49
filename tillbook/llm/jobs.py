"""The corpus operators over a folder of tables, with production settings.

Each function takes the session and the folder that holds ``documents.parquet`` (and
``labels.parquet`` for the classifiers), and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import bpe, exact_dedup, jaccard_join, lexical_search, licenses, mixing, order_minhash, partial_matching, quality, repeated_passages, surrogates, toxicity
from tillbook.llm.storage import send_code, shared_folder

TOKENIZER_FILE = "byte_bpe_50k.json"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    send_code(spark)
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def personal_data_replaced(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document with surrogates for personal data, and how many were put in.

    The key is read from the environment variable SURROGATE_KEY; without it, surrogates are the
    same for everyone who runs this job, which suits trials only.
    """
    key = os.environ.get("SURROGATE_KEY", "trial").encode()
    found = surrogates.with_surrogates(documents(spark, base_dir), key)
    kinds = F.array_join(F.array_sort(F.array_distinct("entities.kind")), ",")
    return found.select("doc_id", F.size("entities").cast("long").alias("n_replaced"), kinds.alias("kinds"), "text")


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of each document."""
    tokens = bpe.encode_and_decode(documents(spark, base_dir).select("doc_id", "text"), tokenizer_path())
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighing 5, 2, 1 in turn, takes from each document."""
    return mixing.mix_sources(documents(spark, base_dir))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by checksum of their id, from which no label is learned."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def _training_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/labels.parquet").filter(~is_held_out(F.col("doc_id")))


def _predicted(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is of good quality, judged by how it compresses."""
    docs = documents(spark, base_dir)
    return _predicted(quality.score_quality(docs, quality.fit_quality(docs, _training_labels(spark, base_dir))), 0.3)


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document keeps the text of each group of identical texts, with a new digest index."""
    index = exact_dedup.DigestIndex(spark, shared_folder(spark, "digest-index"))
    return exact_dedup.deduplicate(documents(spark, base_dir), index)


def edit_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order MinHash fingerprints of each document and of an edited form of it, compared."""
    return order_minhash.fingerprint_edits(documents(spark, base_dir))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    labels = lambda c: F.array_join(F.array_sort(F.array_distinct(c)), ",")
    return licenses.scan_licenses(documents(spark, base_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").cast("long").alias("first_word"),
        F.array_max("phrases.first").cast("long").alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"),
        labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max(F.concat("phrases.confidence", "notices.confidence")), F.lit(0.0)).alias("score"),
        "notices",
    )


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is toxic, with disguised words restored."""
    docs = documents(spark, base_dir)
    return _predicted(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, _training_labels(spark, base_dir))), 0.5)


def without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document left after removing 20-word passages that stand earlier."""
    return repeated_passages.remove_repeated_passages(documents(spark, base_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word n-grams, through any chain of links."""
    return jaccard_join.near_duplicate_groups(documents(spark, base_dir), length=4, percent=85)


def byte_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of each document under a byte model and a word model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = partial_matching.score_texts(documents(spark, base_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_for_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that best match the words of each text in ``benchmark.parquet``."""
    return lexical_search.rank_documents(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
