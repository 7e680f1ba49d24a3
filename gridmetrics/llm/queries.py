"""Predefined ``(spark, data_dir)`` queries that run each operator on its full table with default parameters.

Queries that can be expressed in plain SQL are followed by the equivalent DuckDB statement.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics import llm
from gridmetrics.session import session_settings
from gridmetrics.sources.scratch import materialize
from gridmetrics.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
PAGES = InputTable("pages", "page_id bigint, url string, html string")
BENCHMARK = InputTable("benchmark", "item_id bigint, text string")

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 4096

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents, returning removal counts and a digest of the remainder."""
    return llm.remove_repeated_bytes(DOCUMENTS.load(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.array_size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return llm.extract_main_text(PAGES.load(spark, data_dir)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page and document using a model trained on the document labels.

    Pages are classified from their main text, markup and URL, and documents from their text and source.
    """
    docs = DOCUMENTS.load(spark, data_dir)
    pages = llm.extract_main_text(
        PAGES.load(spark, data_dir).withColumn(
            "declared", llm.declared_language("html")
        )
    )
    corpus = docs.select("doc_id", "text", F.col("source").alias("url")).unionByName(
        pages, allowMissingColumns=True
    )
    return llm.identify_languages(
        corpus, llm.train_language_model(docs), ["doc_id", "page_id"], "url", "declared"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed a 4,096-token context window."""
    counts = llm.count_tokens(
        DOCUMENTS.load(spark, data_dir), get_tokenizer_path(PIECE_MODEL_FILE)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-sentence spans from each document and count the bytes and spans removed."""
    deduplicated = llm.remove_repeated_sentences(DOCUMENTS.load(spark, data_dir))
    return deduplicated.withColumn("n_spans", F.array_size("spans").cast("long")).drop(
        "spans"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest ID in its connected component (Hamming distance <= 4)."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return llm.near_duplicates(DOCUMENTS.load(spark, data_dir)).select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against the default allow and block rules."""
    rule_structs = (F.struct(*map(F.lit, rule)) for rule in URL_RULES)
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*rule_structs)))
        .toDF("host", "path", "verdict")
    )
    return llm.judge_urls(PAGES.load(spark, data_dir), rules)


URL_FILTER_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN LATERAL (
    SELECT rule_host || rule_path AS rule, verdict FROM rules
    WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    ORDER BY length(rule) DESC LIMIT 1) ON true
"""


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the matching item IDs and the maximum containment."""
    return llm.find_contamination(
        DOCUMENTS.load(spark, data_dir), BENCHMARK.load(spark, data_dir)
    ).select(
        "doc_id",
        (F.array_size("matches") > 0).alias("contaminated"),
        F.array_size("matches").cast("long").alias("n_items"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias(
            "max_containment"
        ),
        F.col("matches.item_id").alias("items"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return llm.exact_duplicates(DOCUMENTS.load(spark, data_dir)).drop("variant")


EXACT_DEDUP_SQL = r"""
WITH normalized AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id, first(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM normalized WINDOW ranked AS (PARTITION BY content ORDER BY size DESC, doc_id NULLS LAST)
"""


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded bytes."""
    ranks = llm.load_ranks(get_tokenizer_path(BYTE_RANKS_FILE))
    digests = llm.encode_documents(DOCUMENTS.load(spark, data_dir), ranks).select(
        "doc_id",
        F.array_size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(llm.decode_ids("ids", ranks), 256).alias("decoded_sha256"),
    )
    # The encoder and decoder run concurrently in each task, so materialize while the smaller batch limit is in effect.
    with session_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}):
        return materialize(digests)
