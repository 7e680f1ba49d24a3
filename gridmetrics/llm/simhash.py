"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.llm.documents import (
    KEY,
    collect_dense_counts,
    select_keyed_texts,
    filter_kept_documents,
    seniority,
)
from gridmetrics.llm.kernels import hamming
from gridmetrics.llm.kernels.hamming import (
    FINGERPRINT_BITS,
    HALF_BITS,
    CostModel,
    BitPartitions,
    probe_cells,
)
from gridmetrics.operators.graphs import find_connected_components
from gridmetrics.operators.relational import join_dimension
from gridmetrics.sources.scratch import materialize, materialize_and_measure, release

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
FINGERPRINTS_PER_SHARD = 1024

_ENTRIES_SCHEMA = "cell long, fingerprint long"
_MAX_SKEWED_CELL_BYTES = 8 << 20


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the key and 64-bit SimHash ``fingerprint`` of each row.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than half
    of the XXH64 hashes of the text's shingles, including duplicates. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a null or blank text has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, got {shingle_words}")
    kernel = partial(hamming.fingerprint_texts, shingle_words)
    return select_keyed_texts(docs).mapInArrow(
        kernel, "doc_id long, variant int, fingerprint long"
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: its key, its ``fingerprint``, the smallest ``doc_id`` in its component as
    ``component_id``, and a ``kept`` flag marking that canonical document. The search has no false negatives.

    Fingerprints are deduplicated before the search, so identical copies count once regardless of their number.

    Blank and null texts share fingerprint zero, which is matched like any other. A null ``doc_id`` sorts last, and
    if different texts share the smallest ID, only one is kept. Other columns are ignored, and empty input produces
    empty output.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    grouped = fingerprints.groupBy("fingerprint").agg(
        F.min(seniority()).alias("eldest"), F.count("*").alias("copies")
    )
    distinct_fingerprints, n_fingerprints = materialize_and_measure(
        grouped, F.count("*")
    )
    edges, n_edges = materialize_and_measure(
        find_hamming_edges(distinct_fingerprints, n_fingerprints, max_distance),
        F.count("*"),
    )
    components = find_connected_components(edges, n_edges)

    members = materialize(
        distinct_fingerprints.join(
            components.withColumnRenamed("id", "fingerprint"), "fingerprint", "left"
        )
        .filter((F.col("copies") > 1) | F.col("leader").isNotNull())
        .select(
            "fingerprint", "eldest", F.coalesce("leader", "fingerprint").alias("leader")
        )
    )
    canonical_by_component = materialize(
        members.groupBy("leader").agg(F.min("eldest").alias("eldest"))
    )
    canonical_by_fingerprint = materialize(
        join_dimension(members.drop("eldest"), canonical_by_component, ["leader"]).drop(
            "leader"
        )
    )
    release(distinct_fingerprints, edges, components, members, canonical_by_component)

    canonical = F.coalesce("eldest", seniority())
    return join_dimension(
        fingerprints, canonical_by_fingerprint, ["fingerprint"]
    ).select(
        *KEY,
        "fingerprint",
        canonical["doc_id"].alias("component_id"),
        canonical.eqNullSafe(seniority()).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row of ``docs`` per :func:`near_duplicates` component, preserving all columns."""
    return filter_kept_documents(
        docs, near_duplicates(docs, shingle_words, max_distance)
    )


def find_hamming_edges(
    distinct_fingerprints: DataFrame,
    n_fingerprints: int,
    max_distance: int,
    per_shard: int = FINGERPRINTS_PER_SHARD,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all fingerprint pairs within ``max_distance``.

    ``distinct_fingerprints`` is scanned several times and must have ``n_fingerprints`` unique ``fingerprint`` values.
    Correlated bits are grouped into partitions, and each fingerprint is indexed in one cell per partition, keyed by
    its value in those bits. Each fingerprint then chooses a distance threshold per partition from estimated
    candidate counts and probes the cells within it. Skewed cells are split into shards of about ``per_shard``
    entries, and their probes are replicated to every shard.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must be in 0..{FINGERPRINT_BITS - 1}, got {max_distance}"
        )
    fingerprints = distinct_fingerprints.select("fingerprint")
    partitions = _partition_bits(fingerprints, n_fingerprints, max_distance)
    entries = fingerprints.mapInArrow(
        partial(hamming.index_fingerprints, partitions), _ENTRIES_SCHEMA
    )
    cell_sizes = materialize(entries.groupBy("cell").count())
    shards_per_cell = F.ceil(F.col("count") / per_shard).cast("int").alias("shards")
    skewed_cells = materialize(
        cell_sizes.filter(F.col("count") > per_shard).select("cell", shards_per_cell)
    )

    # The broadcast holds at most 2^16 counts per partition half and distance, regardless of corpus size.
    rings = CostModel.from_histograms(
        partitions, max_distance, _compute_histograms(cell_sizes, len(partitions))
    ).rings
    broadcast_rings = fingerprints.sparkSession.sparkContext.broadcast(rings)
    release(cell_sizes)
    probes = fingerprints.mapInArrow(
        lambda batches: probe_cells(
            CostModel(partitions, max_distance, broadcast_rings.value), batches
        ),
        _ENTRIES_SCHEMA,
    )

    def assign_shards(df: DataFrame, is_probe: bool) -> DataFrame:
        n_shards = F.coalesce("shards", F.lit(1))
        salt = (
            F.explode(F.sequence(F.lit(0), n_shards - 1))
            if is_probe
            else F.pmod(F.hash("fingerprint"), n_shards)
        )
        return (
            join_dimension(
                df,
                skewed_cells,
                ["cell"],
                broadcast_limit=_MAX_SKEWED_CELL_BYTES,
                source=entries,
            )
            .withColumn("number", salt)
            .select(
                F.xxhash64("cell", "number").alias("shard"),
                F.lit(is_probe).alias("is_probe"),
                "fingerprint",
            )
        )

    shuffled = (
        assign_shards(entries, False)
        .union(assign_shards(probes, True))
        .repartition("shard")
    )
    # Use a total sort order so that a retried task selects the same spanning edges.
    ordered = shuffled.sortWithinPartitions("shard", "is_probe", "fingerprint")
    return ordered.mapInArrow(
        partial(hamming.verify_probes, max_distance), "a long, b long"
    ).distinct()


def _partition_bits(
    fingerprints: DataFrame, n_fingerprints: int, max_distance: int
) -> BitPartitions:
    cooccurrences = collect_dense_counts(
        fingerprints.mapInArrow(hamming.count_bit_pairs, "slot long, count long"),
        (FINGERPRINT_BITS, FINGERPRINT_BITS),
    )
    return hamming.group_correlated_bits(
        cooccurrences,
        n_fingerprints,
        hamming.choose_partition_widths(n_fingerprints, max_distance),
    )


def _compute_histograms(cell_sizes: DataFrame, n_partitions: int) -> np.ndarray:
    """Count fingerprints by bit partition, half and value."""
    partition = F.shiftright("cell", 2 * HALF_BITS)
    slots = [
        F.shiftleft(2 * partition + half, HALF_BITS)
        + F.shiftright("cell", half * HALF_BITS) % (1 << HALF_BITS)
        for half in (0, 1)
    ]
    return collect_dense_counts(
        cell_sizes.withColumn("slot", F.explode(F.array(*slots))),
        (n_partitions, 2, 1 << HALF_BITS),
    )
