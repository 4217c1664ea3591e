"""Queries that run the corpus operators with production settings on the tables in a corpus folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from keymend.llm import (
    bpe,
    exact_dedup,
    jaccard,
    language,
    line_dedup,
    mixing,
    neighbours,
    quality,
    trie_model,
)
from keymend.llm.frames import read_corpus_table
from keymend.llm.words import collapse_whitespace

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score and classify documents by perplexity under a model trained on good, non-toxic documents."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    model = quality.train_quality_model(
        docs, labels.filter("quality = 1 AND toxic = 0")
    )
    classified = quality.classify_quality(quality.add_perplexity(docs, model))
    return classified.select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
        "kept",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` from training to measure accuracy."""
    docs = read_corpus_table(spark, folder, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    identifier = language.train_identifier(docs.filter("NOT held_out"))
    return language.identify_languages(docs, identifier).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    decoded = bpe.round_trip(
        read_corpus_table(spark, folder, "documents"), read_vocabulary(tokenizer_dir)
    )
    return decoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(
    spark: SparkSession, folder: str, factor: float = 2.0
) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is a multiple of 100."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    index = neighbours.build_index(vectors)
    return neighbours.nearest_neighbours(
        index, vectors.filter("vec_id % 100 = 0"), k=10, factor=factor
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove each document's lines that are within edit distance 2 of an earlier line in the corpus."""
    cleaned = line_dedup.remove_duplicate_lines(
        read_corpus_table(spark, folder, "documents"), max_edits=2
    )
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's trigram log probability. A fifth are ``held_out`` from training."""
    docs = read_corpus_table(spark, folder, "documents").withColumn(
        "held_out", _in_fold(1, of=5)
    )
    model = trie_model.train_model(docs.filter("NOT held_out"))
    train_tokens = lit(model.head.tokens).cast("long").alias("train_tokens")
    scored = trie_model.score_documents(docs, model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the minimum id in its cluster (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard.find_near_duplicate_clusters(
        read_corpus_table(spark, folder, "documents"), threshold=0.8, width=5
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with the id retained from its exact-duplicate group and a text digest."""
    docs = read_corpus_table(spark, folder, "documents")
    duplicate_groups = exact_dedup.find_exact_duplicates(
        docs.withColumn("text_sha256", sha2(collapse_whitespace("text"), 256))
    )
    return duplicate_groups.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation in the training mix."""
    docs = read_corpus_table(spark, folder, "documents")
    return plan_training_mix(docs).select("doc_id", *mixing.PLAN_COLUMNS)


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a training mix 1.5 times the corpus size, with at most two epochs per document."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME, MAX_EPOCHS
    )


def read_vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Read the multilingual vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` among ``of`` deterministic folds. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
