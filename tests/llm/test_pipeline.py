from random import Random

import pytest

import corpus_pipeline
from gridmetrics.llm.queries import BENCHMARK, DOCUMENTS
from gridmetrics.sources.scratch import materialize
from tests.llm.brute_force import byte_bpe_ids
from tests.llm.corpora import prose, with_conflicting_columns
from tests.support.files import write_table
from tests.support.frames import collect_sorted_tuples


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write synthetic tables and return their directory and the documents grouped by the stage that should drop them."""
    rng = Random(10)
    benchmark_text = prose(rng, 4)
    long_text = prose(rng, 1500)
    clean_docs = [
        (doc_id, prose(rng, 30, ("en", "de", "es")[doc_id % 3])) for doc_id in range(30)
    ]
    docs_by_drop_stage = {
        None: [(None, prose(rng, 9)), *clean_docs, (30, long_text)],
        "language_id": [
            (40, None),
            (41, ""),
            (42, "404 / 500"),
            (43, prose(rng, 30, "ru")),
            (None, None),
        ],
        "exact_dedup": [
            clean_docs[0],
            (50, clean_docs[1][1]),
            (51, clean_docs[2][1].replace(" ", "", 2)),
        ],
        "simhash_near_dedup": [
            (60, f"{long_text} The end."),
            (61, clean_docs[3][1].upper()),
        ],
        "decontamination": [
            (70, f"{prose(rng, 200)} {benchmark_text} {prose(rng, 200)}")
        ],
    }
    rows = [
        (
            doc_id,
            text,
            ("en", "de", "es")[doc_id % 3] if doc_id in range(30) else None,
            "source" if doc_id else None,
        )
        for stage_docs in docs_by_drop_stage.values()
        for doc_id, text in stage_docs
    ]
    data_dir = tmp_path_factory.mktemp("planted")
    write_table(DOCUMENTS, data_dir, rows)
    write_table(BENCHMARK, data_dir, [(1, benchmark_text)])
    return str(data_dir), docs_by_drop_stage


def test_each_stage_drops_expected_documents(spark, planted, ranks):
    data_dir, docs_by_drop_stage = planted
    docs_df = with_conflicting_columns(DOCUMENTS.load(spark, data_dir))
    *filters, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert set(
            collect_sorted_tuples(
                docs_df.exceptAll(filtered_df).select("doc_id", "text")
            )
        ) == set(docs_by_drop_stage[name])
        docs_df = filtered_df
    expected = [
        (doc_id, token_ids, len(token_ids))
        for doc_id, token_ids in byte_bpe_ids(docs_by_drop_stage[None], ranks)
    ]
    assert collect_sorted_tuples(encode(spark, docs_df, data_dir)) == expected


def test_end_to_end_with_empty_input(spark, tmp_path):
    for table in (DOCUMENTS, BENCHMARK):
        write_table(table, tmp_path, [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.collect()) == (["doc_id", "ids", "n_tokens"], [])
