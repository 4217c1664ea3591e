"""Corpus preparation pipeline: convert raw documents into a tokenized training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT

The input columns are ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. Every stage except
the last preserves its input columns, and all stages accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from keymend.llm import bpe, exact_dedup, jaccard, language, mixing
from keymend.llm.frames import read_corpus_table, materialize_and_clean_shuffles
from keymend.llm.queries import plan_training_mix, read_vocabulary
from keymend.session import build_session
from keymend.sources.workspace import temporary_tables

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mostly in a labelled language.

    The language identifier is trained on the input's ``lang`` column. Unlabelled and duplicate rows
    are scored like any other row. If no row is labelled, the result is empty.
    """
    identified = language.identify_languages(
        _select_with_row_struct(docs, "text"), language.train_identifier(docs)
    )
    return identified.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id. Null is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster.

    Documents match at a Jaccard similarity threshold of 0.8 over five-word shingles. Documents with
    no words never match and are retained. Duplicate rows are collapsed into one.
    """
    return jaccard.drop_near_duplicates(docs, threshold=0.8, width=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Null is a separate source.

    Upsampled documents keep their id. The last document of each source is truncated to fit the
    word budget, and documents with no words are dropped.
    """
    mixed = mixing.apply_mix_plan(
        plan_training_mix(_select_with_row_struct(docs, "doc_id", "text", "source"))
    )
    n_chars = when(col("cut"), length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return mixed.select(row.alias("row")).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null or empty text yields no tokens."""
    encoded = bpe.encode(docs, read_vocabulary())
    return encoded.withColumn("n_tokens", size("token_ids").cast("long")).drop("text")


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_and_clean_shuffles(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a corpus directory and write the result to a new directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with temporary_tables(spark):
        run(spark, args.corpus).write.parquet(args.output)


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct that protects the input columns from being overwritten."""
    return docs.select(*columns, struct("*").alias("row"))


if __name__ == "__main__":
    main()
