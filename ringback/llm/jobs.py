"""Jobs over a folder of tables: each takes the session and the folder, and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringback.llm import collocations, contamination, jaccard, language, mixing, neighbours, passages, quality, substrings, token_store, wordpieces
from ringback.session import ensure_checkpoint_dir, new_work_dir

TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, size and checksum of every document's token ids, read back from a new token store."""
    ensure_checkpoint_dir(spark)
    out = new_work_dir(spark, "token-store")
    token_store.write_tokens(documents(spark, base_dir), tokenizer_file(), out)
    return token_store.token_digests(spark, out)


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus with its sources evened out: weights are the square roots of their sizes."""
    docs = documents(spark, base_dir)
    return mixing.mix_sources(docs, mixing.smoothed_weights(docs))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and a digest of whose they are."""
    bench = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    found = contamination.find_contamination(documents(spark, base_dir).select("doc_id", "text"), bench)
    hits = F.aggregate("contamination.spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        F.col("contamination.n_words").cast("long").alias("n_words"),
        hits.cast("long").alias("n_hit"),
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language.detect_language(documents(spark, base_dir))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, and whether it is good enough to keep."""
    scored = quality.score_quality(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/labels.parquet"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth embedding."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document lie in passages an earlier one has, and a digest of the rest."""
    done = passages.remove_repeated_passages(documents(spark, base_dir))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share 90 percent of their three-word shingles."""
    return jaccard.near_duplicates(documents(spark, base_dir), n=3, percent=90).withColumnRenamed("n_ngrams", "n_shingles")


def repeated_substrings(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many bytes of each document lie in strings that occur elsewhere, and a digest of the rest."""
    done = substrings.remove_repeated_substrings(documents(spark, base_dir))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encoded_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many SentencePiece ids each document has, with digests of the ids and of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    done = wordpieces.encode_and_decode(documents(spark, base_dir), model)
    return done.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(documents(spark, base_dir))
