from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmetrics.llm import drop_near_duplicates, near_duplicates
from gridmetrics.llm.kernels import hamming
from gridmetrics.llm.simhash import compute_fingerprints, find_hamming_edges
from tests.llm import brute_force
from tests.llm.brute_force import sort_rows
from tests.llm.corpora import DOCS_SCHEMA, prose
from tests.support.frames import create_df, collect_sorted_tuples


def test_single_shingle_fingerprint_equals_shingle_hash(spark):
    fingerprints_df = compute_fingerprints(
        create_df(spark, DOCS_SCHEMA, [(1, " One\tTWO  Été\n")])
    )
    assert (
        fingerprints_df.filter(
            F.col("fingerprint") == F.xxhash64(F.lit("one two Été"))
        ).count()
        == 1
    )


def test_ring_allocation_minimizes_cost():
    costs = np.cumsum(
        np.random.default_rng(0).exponential(size=(3, 6, 40)) ** 3, axis=1
    )
    candidates = [rings for rings in product(range(6), repeat=3) if sum(rings) == 5]
    expected = [
        min(candidates, key=lambda rings: costs[range(3), rings, query].sum())
        for query in range(40)
    ]
    assert list(map(tuple, hamming.allocate_rings(costs).T)) == expected


def test_correlated_bits_are_grouped_into_partition_skipped_by_queries():
    rng = np.random.default_rng(1)
    bits = rng.integers(2, size=(5000, 64))
    bits[:, 1::4] = bits[:, [1]]
    partitions = hamming.group_correlated_bits(bits.T @ bits, len(bits), [16] * 4)
    assert sorted(partitions[0]) == list(range(1, 64, 4))

    cells = hamming.assign_cells(
        np.packbits(bits, bitorder="little").view(np.int64), partitions
    )
    histograms = [
        [np.bincount(keys >> shift & 0xFFFF, minlength=1 << 16) for shift in (0, 16)]
        for keys in cells
    ]
    rings = hamming.allocate_rings(
        hamming.CostModel.from_histograms(partitions, 4, np.array(histograms)).costs(
            cells
        )
    )
    assert (rings[0] == 0).all() and (rings.sum(axis=0) == 5).all()


def test_partition_widths_increase_with_corpus_size():
    widths = [
        hamming.choose_partition_widths(count, 4) for count in (10**5, 10**8, 10**11)
    ]
    assert widths == [[16] * 4, [21, 21, 22], [32, 32]]


@pytest.mark.parametrize(
    ("distance", "assumed_count"), [(4, 10**3), (4, 10**11), (7, 10**8)]
)
def test_hamming_components_match_brute_force_on_skewed_data(
    spark, distance, assumed_count
):
    rng = Random(distance)
    center = rng.getrandbits(64)
    values = {
        center ^ sum(1 << bit for bit in rng.sample(range(0, 64, 2), rng.randint(0, 6)))
        for _ in range(500)
    }
    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(4):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            )
            values.add(value)
    signed_df = create_df(
        spark, "fingerprint long", [(value - (value >> 63 << 64),) for value in values]
    )
    edges = collect_sorted_tuples(
        find_hamming_edges(signed_df, assumed_count, distance, per_shard=8)
    )
    actual = brute_force.connected_components(
        values, [(a % 2**64, b % 2**64) for a, b in edges]
    )
    assert actual == brute_force.hamming_components(values, distance)


def test_edge_case_rows_match_brute_force(awkward_docs, awkward_rows):
    actual = collect_sorted_tuples(
        near_duplicates(awkward_docs).select("doc_id", "fingerprint", "component_id")
    )
    unsigned = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ]
    assert sort_rows(unsigned) == sort_rows(brute_force.simhash_groups(awkward_rows))


def test_deduplication_keeps_one_document_per_component(spark):
    text, other_text, null_id_text = (prose(Random(seed), 300) for seed in range(3))
    docs = [
        (7, text),
        (5, f"{text} Extra."),
        (5, f"{text} Extra."),
        (None, text),
        (9, other_text),
        *[(None, null_id_text)] * 2,
    ]
    assert collect_sorted_tuples(
        drop_near_duplicates(create_df(spark, DOCS_SCHEMA, docs))
    ) == [(None, null_id_text), docs[1], (9, other_text)]


def test_empty_input(no_docs):
    assert near_duplicates(no_docs).collect() == []
