from random import Random

import pyarrow as pa

from gridmetrics.llm import remove_repeated_sentences
from gridmetrics.llm.kernels.sentences import hash_spans
from tests.llm.brute_force import sort_rows, without_repeated_sentences
from tests.llm.corpora import DOCS_SCHEMA, prose, words
from tests.support.frames import create_df, collect_sorted_tuples


def collect_dedup_results(result):
    return sort_rows(
        (row.doc_id, row.text, list(map(tuple, row.spans))) for row in result.collect()
    )


def test_removes_only_duplicate_spans_that_meet_thresholds(spark):
    first = "The river rose overnight. "
    second = "Nobody had expected it! "
    third = 'They asked "why now?" '
    long_sentence = " ".join(words(Random(1), 60)) + ". "
    cases = [
        (f"Yes. No. Why? {first}{second}{third}{long_sentence}", None),
        (f"Start. {first}{second}{third}End.", "Start. End."),
        (f"Two are too few. {first}{second}So they stay.", None),
        (
            f"{first.upper()}\n{second}\t{third}Case and spacing do not matter.",
            "Case and spacing do not matter.",
        ),
        ("Yes. No. Why? Three very short sentences repeat by chance.", None),
        (
            f"One long sentence is enough. {long_sentence}",
            "One long sentence is enough. ",
        ),
        (
            f"{third}{second}{first}Again. {third}{second}{first}",
            f"{third}{second}{first}Again. ",
        ),
    ]
    result = remove_repeated_sentences(
        create_df(
            spark,
            DOCS_SCHEMA,
            [(doc_id, text) for doc_id, (text, _) in enumerate(cases)],
        )
    )
    assert [
        text for _, text in collect_sorted_tuples(result.select("doc_id", "text"))
    ] == [expected or text for text, expected in cases]


def test_edge_case_rows(awkward_docs, awkward_rows):
    assert collect_dedup_results(remove_repeated_sentences(awkward_docs)) == sort_rows(
        without_repeated_sentences(awkward_rows)
    )


def test_deduplicates_heavily_skewed_span(spark, no_broadcasts):
    rng = Random(2)
    shared_passage = prose(rng, 2)
    docs = [
        (doc_id, shared_passage if doc_id % 3 == 2 else prose(rng, 2))
        for doc_id in range(6000)
    ]
    result = remove_repeated_sentences(
        create_df(spark, DOCS_SCHEMA, docs), sentences=2, min_bytes=0
    )
    assert collect_dedup_results(result) == without_repeated_sentences(
        docs, sentences=2, min_bytes=0
    )


def test_hot_span_is_marked_duplicate_except_for_min_doc_id_per_batch():
    doc_ids = range(700_000, 0, -1)
    input_batch = pa.record_batch(
        {
            "doc_id": doc_ids,
            "variant": [0] * len(doc_ids),
            "text": ["The same again."] * len(doc_ids),
        }
    )
    batches = [batch.to_pandas() for batch in hash_spans(1, 0, 200, [input_batch])]
    assert len(batches) > 1 and sum(map(len, batches)) == len(doc_ids)
    for spans in batches:
        assert spans.doc_id[~spans.is_repeat].tolist() == [spans.doc_id.min()]


def test_empty_input(no_docs):
    assert remove_repeated_sentences(no_docs).collect() == []
