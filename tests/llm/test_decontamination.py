from random import Random

import pytest

from gridmetrics.llm import drop_contaminated, find_contamination
from tests.llm.brute_force import contained_items, sort_rows
from tests.llm.corpora import DOCS_SCHEMA, with_conflicting_columns, words
from tests.support.frames import create_df, collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"


def matches(result):
    return sorted(
        ((row.doc_id, list(map(tuple, row.matches))) for row in result.collect()),
        key=repr,
    )


def test_containment_threshold_boundary(spark):
    item = [f"w{index}" for index in range(14)]
    texts = [
        " ".join(item[:12]),
        " ".join(item[:11]),
        "“ " + ",\n".join(item).upper(),
        " ".join(item[:5] * 20),
    ]
    docs_df = create_df(spark, DOCS_SCHEMA, enumerate(texts))
    benchmark_df = create_df(spark, ITEMS_SCHEMA, [(7, " ".join(item))])
    assert matches(find_contamination(docs_df, benchmark_df)) == [
        (0, [(7, 0.8)]),
        (1, []),
        (2, [(7, 1.0)]),
        (3, []),
    ]
    clean_df = drop_contaminated(with_conflicting_columns(docs_df), benchmark_df)
    assert collect_sorted_tuples(clean_df.select("doc_id", "matches")) == [
        (1, "mine"),
        (3, "mine"),
    ]


@pytest.mark.parametrize("block_bytes", [40_000, 10**8])
def test_finds_fragmented_items_of_varying_size_in_long_documents(spark, block_bytes):
    rng = Random(6)
    items = [words(rng, size) for size in [5, 6, 7, 9, 14, 20, 37, 70, 300] * 5]
    docs = []
    for doc_id, item in enumerate(items * 2):
        split_index = rng.randrange(len(item))
        end = rng.choice([len(item), len(item) * 5 // 6])
        prefix, filler = (words(rng, rng.choice([0, 30, 5000])) for _ in range(2))
        docs.append(
            (
                doc_id,
                " ".join(
                    prefix + item[: split_index + 4] + filler + item[split_index:end]
                ),
            )
        )
    benchmark = [(item_id, " ".join(item)) for item_id, item in enumerate(items)]
    result = find_contamination(
        create_df(spark, DOCS_SCHEMA, docs),
        create_df(spark, ITEMS_SCHEMA, benchmark),
        block_bytes=block_bytes,
    )
    expected = contained_items(docs, benchmark)
    assert 45 < sum(bool(doc_matches) for _, doc_matches in expected) < 90
    assert sort_rows(matches(result)) == expected


def test_matches_words_of_any_length_at_any_offset(spark):
    items = [
        (size, " ".join(letter * size for letter in "abcde"))
        for size in (1, 7, 8, 9, 16, 17, 5000)
    ]
    docs = [
        (size * 10 + offset, f"{'z' * offset} {text}{' z' * offset}")
        for size, text in items
        for offset in range(3)
    ]
    result = find_contamination(
        create_df(spark, DOCS_SCHEMA, docs), create_df(spark, ITEMS_SCHEMA, items)
    )
    assert sort_rows(matches(result)) == [
        (doc_id, [(doc_id // 10, 1.0)]) for doc_id, _ in docs
    ]


def test_edge_case_rows(spark, awkward_docs, awkward_rows):
    texts = dict(awkward_rows)
    items = [
        (1, None),
        (2, "..."),
        (3, "Word!"),
        (None, texts[20][:200]),
        *[(4, texts[31])] * 2,
        (5, texts[41]),
    ]
    result = find_contamination(
        awkward_docs, with_conflicting_columns(create_df(spark, ITEMS_SCHEMA, items))
    )
    assert matches(result) == sorted(contained_items(awkward_rows, items), key=repr)


def test_empty_documents_or_benchmark(spark, no_docs):
    assert (
        find_contamination(
            no_docs, create_df(spark, ITEMS_SCHEMA, [(1, "a b c d e")])
        ).collect()
        == []
    )
    assert matches(
        find_contamination(
            create_df(spark, DOCS_SCHEMA, [(1, "a b c d e")]),
            create_df(spark, ITEMS_SCHEMA, []),
        )
    ) == [(1, [])]
