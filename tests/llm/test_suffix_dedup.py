from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridmetrics.llm import remove_repeated_bytes
from gridmetrics.llm.kernels.suffixes import longest_previous_factors, previous_smaller
from tests.llm.brute_force import sort_rows, without_repeated_bytes
from tests.llm.corpora import DOCS_SCHEMA, prose
from tests.support.frames import create_df


def collect_dedup_results(result_df):
    rows = result_df.collect()
    assert all(row.n_bytes - row.n_removed == len(row.kept) for row in rows)
    return sort_rows(
        (row.doc_id, bytes(row.kept), list(map(tuple, row.spans))) for row in rows
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 6), min_size=1, max_size=70))
def test_previous_smaller_values(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert previous_smaller(np.array(values)).tolist() == expected


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from([0, 97, 255]), min_size=6, max_size=60).map(bytes))
def test_longest_previous_factors(data):
    starts = np.arange(len(data) - 5)
    windows = [data[start : start + 6] for start in starts]
    expected = [
        max(
            (
                len(commonprefix([window, previous]))
                for previous in windows[: start // 4 * 4]
            ),
            default=0,
        )
        for start, window in enumerate(windows)
    ]
    assert (
        longest_previous_factors(
            np.frombuffer(data, np.uint8), starts, starts // 4, 6
        ).tolist()
        == expected
    )


def test_removes_only_repeats_of_at_least_50_bytes(spark):
    first = "".join(map(chr, range(33, 93)))
    second = "".join(map(chr, range(126, 96, -1)))
    docs = [
        (1, first),
        (2, second),
        (3, f"<{first[:50]}>"),
        (4, f"<{first[1:50]}>"),
        (5, first[30:] + second),
    ]
    actual = collect_dedup_results(
        remove_repeated_bytes(create_df(spark, DOCS_SCHEMA, docs).coalesce(1))
    )
    # Document 4 shares only 49 bytes with document 1, but 50 with document 3 before deduplication.
    assert [spans for _, _, spans in actual] == [[], [], [(1, 51)], [(1, 51)], []]
    assert actual[2][1] == b"<>"


def test_edge_case_rows_match_brute_force(awkward_docs, awkward_rows):
    assert collect_dedup_results(remove_repeated_bytes(awkward_docs)) == sort_rows(
        without_repeated_bytes(awkward_rows, 50)
    )


@pytest.mark.parametrize("length", [8, 21])
def test_random_binary_alphabet_texts_match_brute_force(spark, length):
    rng = Random(length)
    docs = [
        (rng.randrange(200), "".join(rng.choices("a\0", k=rng.randrange(90))))
        for _ in range(300)
    ]
    result_df = remove_repeated_bytes(create_df(spark, DOCS_SCHEMA, docs), length)
    assert collect_dedup_results(result_df) == sort_rows(
        without_repeated_bytes(docs, length)
    )


def test_deduplicates_frequent_passage_and_large_document(spark):
    rng = Random(3)
    passage = prose(rng, 4)
    large_text = rng.randbytes(600_000).hex()
    docs = [
        (doc_id, f"{rng.random()} {passage * (doc_id % 3 == 0)}")
        for doc_id in range(900)
    ]
    actual = collect_dedup_results(
        remove_repeated_bytes(
            create_df(
                spark,
                DOCS_SCHEMA,
                [*docs, (1000, large_text), (1001, f"<{large_text}>")],
            )
        )
    )
    assert actual == [
        *without_repeated_bytes(docs, 50),
        (1000, large_text.encode(), []),
        (1001, b"<>", [(1, 1_200_001)]),
    ]


def test_empty_input(no_docs):
    assert remove_repeated_bytes(no_docs).collect() == []
