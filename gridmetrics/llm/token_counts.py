"""Per-document token counting without encoding the full corpus."""

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.llm.documents import text_or_empty
from gridmetrics.llm.kernels import pieces
from gridmetrics.operators.relational import join_dimension
from gridmetrics.sources.scratch import materialize

MAX_COMMON_PRETOKENS = 1 << 19
MAX_COMMON_BYTES = 48

_FREQUENCIES_SCHEMA = "pretoken binary, frequency long"


def count_tokens(
    docs: DataFrame, model_path: str, max_common: int = MAX_COMMON_PRETOKENS
) -> DataFrame:
    """Count SentencePiece BPE tokens, returning ``doc_id, n_bytes, n_tokens`` for each input row.

    Each distinct pre-token in the corpus is encoded once. The resulting piece counts are joined to per-document
    pre-token frequencies and summed, so documents are never converted to token IDs. Up to ``max_common`` short,
    frequent pre-tokens (the hot join keys) are broadcast for a map-side join; the rest use a shuffle join. Both
    paths produce the same counts.

    ``model_path`` only needs to exist on the driver. Models that normalize their input or whose pieces can span
    words are rejected. BOS and EOS tokens are not counted, and special tokens are treated as ordinary text.

    Null text is treated as empty and has no tokens. IDs may be null or duplicated, and each row is counted
    independently. Other columns are ignored, and empty input produces empty output.
    """
    model_proto = Path(model_path).read_bytes()
    pieces.validate_model(model_proto)
    sc = docs.sparkSession.sparkContext
    broadcast_model = sc.broadcast(model_proto)

    text = text_or_empty()
    normalized_text = F.concat(
        F.lit(" "), F.replace(text, F.lit(pieces.SPACE_MARK), F.lit(" "))
    )
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.when(text == "", text).otherwise(normalized_text).alias("text"),
    )
    vocabulary = materialize(
        texts.select("text")
        .mapInArrow(pieces.corpus_frequencies, _FREQUENCIES_SCHEMA)
        .groupBy("pretoken")
        .agg(F.sum("frequency").alias("frequency"))
        .mapInArrow(
            lambda batches: pieces.count_pieces(broadcast_model.value, batches),
            f"{_FREQUENCIES_SCHEMA}, pieces long",
        )
    )

    broadcast_pretokens = sc.broadcast(
        _collect_common_pretokens(vocabulary, max_common)
    )
    schema = "doc_id long, n_bytes long, n_tokens long, rare array<struct<pretoken: binary, frequency: long>>"
    partial_counts = texts.mapInArrow(
        lambda batches: pieces.join_pretoken_frequencies(
            broadcast_pretokens.value, batches
        ),
        schema,
    )
    # Materialize the generated row IDs before using them so that task retries cannot change them.
    partial_counts = materialize(
        partial_counts.withColumn("row", F.monotonically_increasing_id())
    )

    rare_pretokens = join_dimension(
        partial_counts.select("row", F.inline("rare")),
        vocabulary.drop("frequency"),
        ["pretoken"],
        "inner",
    )
    rare_counts = rare_pretokens.groupBy("row").agg(
        F.sum(F.col("frequency") * F.col("pieces")).alias("rest")
    )
    total_tokens = F.col("n_tokens") + F.coalesce("rest", F.lit(0))
    return partial_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", total_tokens.alias("n_tokens")
    )


def _collect_common_pretokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` short pre-tokens, taking whole log2 frequency buckets in descending order."""
    short_pretokens = vocabulary.filter(F.length("pretoken") <= MAX_COMMON_BYTES)
    frequency_bucket = F.floor(F.log2("frequency"))
    selected_buckets = []
    for bucket, count in sorted(
        short_pretokens.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (limit := limit - count) >= 0:
            selected_buckets.append(bucket)
    return (
        short_pretokens.filter(frequency_bucket.isin(selected_buckets))
        .select("pretoken", "pieces")
        .toArrow()
    )
