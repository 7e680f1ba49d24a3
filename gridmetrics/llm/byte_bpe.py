"""Byte-level BPE encoding and decoding, with long texts distributed across tasks."""

from base64 import b64decode
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.llm.documents import KEY, select_keyed_texts
from gridmetrics.llm.kernels.merges import (
    MARGIN,
    build_character_classes,
    cut_chunks,
    decode_token_ids,
    encode_texts,
    split_chunks,
)
from gridmetrics.session import get_shuffle_partitions
from gridmetrics.sources.scratch import materialize

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 128

_DOC_KEY_SCHEMA = "key struct<doc_id: long, variant: int>"


def load_ranks(path: str) -> dict[bytes, int]:
    """Load a BPE rank file. Each line holds a base64-encoded token and its id, which is also its merge rank."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if not all(bytes([value]) in ranks for value in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: it lacks some single bytes"
        )
    return ranks


def encode_documents(
    docs: DataFrame,
    ranks: dict[bytes, int],
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Tokenise each document without special tokens, returning one ``doc_id, ids`` row per input row.

    Long texts are split into overlapping chunks that are pre-tokenised in parallel. Adjacent chunks are stitched
    at the first pre-token boundary they share in the overlap, since their splits agree from that point on.
    The resulting segments are encoded in parallel and reassembled in order. If a pre-token extends past the
    overlap, the affected chunks are merged and pre-tokenised again, so the ids never depend on chunk boundaries.
    A text that fits in one chunk is encoded in its input partition, without a shuffle.

    A null text is treated as empty and has no ids, and invalid UTF-8 is replaced with U+FFFD. Document ids may be
    null or duplicated, and duplicate rows are preserved. Other columns are ignored. Empty input gives empty output.
    """
    if not 2 * MARGIN <= overlap_chars <= chunk_chars:
        raise ValueError(
            f"overlap_chars must be between {2 * MARGIN} and chunk_chars, got {overlap_chars}"
        )
    ranks_bc, classes_bc = map(
        docs.sparkSession.sparkContext.broadcast, (ranks, build_character_classes())
    )

    def encode(df: DataFrame, key_schema: str) -> DataFrame:
        return df.mapInArrow(
            lambda batches: encode_texts(ranks_bc.value, classes_bc.value, batches),
            f"{key_schema}, ids array<int>",
        )

    texts = select_keyed_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    max_chars = chunk_chars + overlap_chars
    is_long = (F.octet_length("text") > max_chars) & (F.length("text") > max_chars)
    full_span = {
        "lengths": F.lit(None).cast("array<long>"),
        "first": F.lit(0),
        "stop": F.lit(max_chars),
    }
    encoded_short = encode(
        texts.filter(~is_long).drop("variant").withColumns(full_span), "doc_id long"
    )

    segments = _stitch_chunks(
        _split_into_chunks(
            texts.filter(is_long), classes_bc, chunk_chars, overlap_chars
        )
    )
    encoded_long = (
        encode(segments, f"{_DOC_KEY_SCHEMA}, copies long, start long")
        .groupBy("key", "copies")
        .agg(F.flatten(_collect_ordered(F.col("ids"))).alias("ids"))
        .select("key.doc_id", "ids", F.explode(F.sequence(F.lit(1), "copies")))
    )
    return encoded_short.union(encoded_long.select("doc_id", "ids"))


def decode_ids(ids: Column | str, ranks: dict[bytes, int]) -> Column:
    """Decode an array of token ``ids`` to concatenated raw bytes. Cast the result to a string to get the text.

    A token may hold part of a character, so a whole document decodes to valid UTF-8 but a slice may not.
    An empty array gives empty bytes. A null array, or one with a null or unknown id, gives null.
    """
    id_to_token = {rank: token for token, rank in ranks.items()}
    vocab = pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return decode_token_ids(vocab, id_lists)

    return decode(ids)


def _split_into_chunks(
    texts: DataFrame, classes_bc: Broadcast, size: int, overlap: int
) -> DataFrame:
    """Split texts into pre-tokenised chunks, deduplicated by id and text, with the row count in ``copies``."""
    keyed_texts = texts.select(F.struct(*KEY).alias("key"), "text")
    chunks = keyed_texts.mapInArrow(
        partial(cut_chunks, size, overlap),
        f"{_DOC_KEY_SCHEMA}, start long, text string",
    )
    schema = f"{_DOC_KEY_SCHEMA}, start long, text string, copies long, lengths array<long>, head array<long>, tail array<long>"
    return materialize(
        chunks.repartition(get_shuffle_partitions(texts.sparkSession), "key", "start")
        .groupBy("key", "start", "text")
        .count()
        .mapInArrow(
            lambda batches: split_chunks(classes_bc.value, size, overlap, batches),
            schema,
        )
    )


def _stitch_chunks(chunks: DataFrame) -> DataFrame:
    """Return segments whose ``first`` to ``stop`` ranges cover each text without splitting a pre-token."""
    doc_window = Window.partitionBy("key").orderBy("start")
    shared_boundary = F.array_min(
        F.array_intersect(F.lag("tail").over(doc_window), "head")
    )
    bounds = chunks.select(
        "key",
        "start",
        F.when(F.col("start") == 0, 0).otherwise(shared_boundary).alias("stitch"),
    )
    # Without a shared boundary, a chunk is used from its start and belongs to the previous chunk's segment.
    effective_start = F.coalesce("stitch", "start")
    bounds = bounds.withColumn("stretch", F.max("stitch").over(doc_window)).select(
        "key",
        "start",
        "stretch",
        (effective_start - F.col("start")).alias("first"),
        (F.lead(effective_start).over(doc_window) - F.col("start")).alias("stop"),
        (F.count("*").over(Window.partitionBy("key", "stretch")) == 1).alias("alone"),
    )
    aligned = chunks.join(materialize(bounds), ["key", "start"]).withColumn(
        "stop", F.coalesce("stop", F.length("text"))
    )

    first = F.col("first").cast("int")
    stop = F.col("stop").cast("int")
    # Pre-tokenising a merged segment needs the text that follows it, because the pattern uses lookahead.
    lookahead = F.max_by(F.substring("text", stop + 1, MARGIN), "start")
    merged_text = F.concat(
        F.array_join(
            _collect_ordered(F.substring("text", first + 1, stop - first)), ""
        ),
        lookahead,
    )
    multi_chunk = (
        aligned.filter(~F.col("alone"))
        .groupBy("key", "copies", "stretch")
        .agg(
            merged_text.alias("text"),
            F.lit(0).alias("first"),
            F.sum(stop - first).alias("stop"),
        )
        .withColumnRenamed("stretch", "start")
    )
    single_chunk = aligned.filter("alone").select(
        "key", "copies", "start", "text", "lengths", "first", "stop"
    )
    return single_chunk.unionByName(multi_chunk, allowMissingColumns=True)


def _collect_ordered(column: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct("start", column.alias("part"))))["part"]
