"""Compare the built-in queries on the sample tables with SQL, brute-force and reference tokenizer results."""

import html
import re
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

from gridmetrics.llm import queries
from tests.llm import brute_force
from tests.llm.brute_force import sort_rows
from tests.support.frames import assert_same_rows, collect_sorted_tuples


def read(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def docs(sample_dir):
    return read(sample_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_filter, queries.URL_FILTER_SQL),
        (queries.exact_dedup, queries.EXACT_DEDUP_SQL),
    ],
    ids=["url_filter", "exact_dedup"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    assert_same_rows(query(spark, sample_dir), connection.sql(sql).to_arrow_table())


def test_suffix_array_dedup(spark, sample_dir, docs):
    expected = []
    for doc_id, remaining_bytes, runs in brute_force.without_repeated_bytes(docs, 50):
        removed_count = sum(stop - start for start, stop in runs)
        expected.append(
            (
                doc_id,
                len(remaining_bytes) + removed_count,
                removed_count,
                len(runs),
                sha256(remaining_bytes).hexdigest(),
            )
        )
    assert collect_sorted_tuples(
        queries.suffix_array_dedup(spark, sample_dir)
    ) == sort_rows(expected)


def test_html_extraction_returns_article_text(spark, sample_dir):
    expected = []
    for page_id, url, page in read(sample_dir, "pages", "page_id", "url", "html"):
        article = (page or "").partition("<article>")[2].partition("</article>")[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_tuples(
        queries.html_extraction(spark, sample_dir)
    ) == sort_rows(expected)


def test_language_id_matches_labels_and_markup(spark, sample_dir):
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(queries.language_id(spark, sample_dir))
    }
    expected = {
        (doc_id, None): lang
        for doc_id, lang in read(sample_dir, "documents", "doc_id", "lang")
    }
    for page_id, page in read(sample_dir, "pages", "page_id", "html"):
        expected[None, page_id] = page and re.search('lang="(..)"', page)[1]
    assert actual.keys() == expected.keys()
    labelled_keys = [key for key, lang in expected.items() if lang]
    assert sum(actual[key] == expected[key] for key in labelled_keys) >= 0.99 * len(
        labelled_keys
    )


def test_token_counts(spark, sample_dir, docs):
    counts = brute_force.sentencepiece_token_counts(
        docs, queries.get_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    assert collect_sorted_tuples(queries.token_counts(spark, sample_dir)) == sort_rows(
        (*row, row[2] > 4096) for row in counts
    )


def test_sentence_span_dedup(spark, sample_dir, docs):
    expected = [
        (doc_id, text, len(runs))
        for doc_id, text, runs in brute_force.without_repeated_sentences(docs)
    ]
    result = queries.sentence_span_dedup(spark, sample_dir).select(
        "doc_id", "text", "n_spans"
    )
    assert collect_sorted_tuples(result) == sort_rows(expected)


def test_simhash_near_dedup(spark, sample_dir, docs):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force.simhash_groups(docs)
    ]
    assert collect_sorted_tuples(
        queries.simhash_near_dedup(spark, sample_dir)
    ) == sort_rows(expected)


def test_decontamination(spark, sample_dir, docs):
    expected = [
        (
            doc_id,
            bool(matches),
            len(matches),
            max((containment for _, containment in matches), default=0),
            [item_id for item_id, _ in matches],
        )
        for doc_id, matches in brute_force.contained_items(
            docs, read(sample_dir, "benchmark", "item_id", "text")
        )
    ]
    assert any(row[1] for row in expected)
    assert collect_sorted_tuples(
        queries.decontamination(spark, sample_dir)
    ) == sort_rows(expected)


def test_byte_bpe(spark, sample_dir, docs, ranks):
    def hash_text(text):
        return sha256((text or "").encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(token_ids),
            hash_text(" ".join(map(str, token_ids))),
            hash_text(text),
        )
        for (doc_id, token_ids), (_, text) in zip(
            brute_force.byte_bpe_ids(docs, ranks), docs
        )
    ]
    assert collect_sorted_tuples(queries.byte_bpe(spark, sample_dir)) == sort_rows(
        expected
    )
