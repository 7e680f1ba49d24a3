"""Convert raw documents to token IDs: filter by language, deduplicate, decontaminate and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet`` and ``benchmark.parquet``, and ``TOKENIZER_DIR`` points to the vocabulary
directory. Every stage except the last only filters rows, preserving their values and any extra columns. See each
stage's operator for how it handles null IDs, duplicate rows and empty tables.
"""

import argparse
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics import build_session, llm
from gridmetrics.llm.queries import (
    BENCHMARK,
    BYTE_RANKS_FILE,
    DOCUMENTS,
    get_tokenizer_path,
)
from gridmetrics.sources.scratch import allow_local_scratch, materialize, release


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified with high confidence as one of the corpus's labeled languages.

    The ``source`` column is used as the host. Texts that are null, have no letters or match no known language are dropped.
    """
    return llm.keep_languages(docs, llm.train_language_model(docs), address="source")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the longest."""
    return llm.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 4-word shingles, Hamming distance <= 4)."""
    return llm.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's 5-word shingles."""
    return llm.drop_contaminated(
        docs, BENCHMARK.load(spark, sf_dir), shingle_words=5, threshold=0.8
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, the token ``ids`` and the token count ``n_tokens``."""
    encoded_df = llm.encode_documents(
        docs, llm.load_ranks(get_tokenizer_path(BYTE_RANKS_FILE))
    )
    return encoded_df.withColumn("n_tokens", F.array_size("ids").cast("long"))


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared scratch storage."""
    docs = DOCUMENTS.load(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


# This fallback directory is only used by single-process sessions without spark.checkpoint.dir.
allow_local_scratch(tempfile.gettempdir())

if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder with the input tables")
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.tables).write.parquet(options.output)
