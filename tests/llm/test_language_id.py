"""Tests for language identification, using synthetic languages and URLs."""

from random import Random

import pytest

from gridmetrics.llm import (
    declared_language,
    identify_languages,
    keep_languages,
    train_language_model,
)
from gridmetrics.llm.queries import DOCUMENTS
from tests.llm.corpora import prose, with_conflicting_columns
from tests.support.frames import create_df, collect_sorted_tuples

LABELLED_SCHEMA = "text string, lang string"
PAGES_SCHEMA = "doc_id long, text string, url string, declared string"
# A word that appears in the training data for every language.
AMBIGUOUS_TEXT = "okay"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(8)
    rows = [
        (prose(rng, 300, language) + f" {AMBIGUOUS_TEXT}" * 9, language)
        for language in ("de", "en", "es")
    ]
    return train_language_model(
        create_df(spark, LABELLED_SCHEMA, [*rows, (None, "en"), ("unlabelled", None)])
    )


def test_held_out_accuracy(spark, sample_dir):
    docs_df = DOCUMENTS.load(spark, sample_dir).dropna()
    trained_model = train_language_model(docs_df.filter("doc_id % 2 = 0"))
    predictions = collect_sorted_tuples(
        identify_languages(
            docs_df.filter("doc_id % 2 = 1"), trained_model, ["lang"], address="source"
        )
    )
    assert (
        sum(label == language for label, language, *_ in predictions)
        >= 0.99 * len(predictions)
        > 0
    )


def test_url_and_declared_language_disambiguate_short_texts_only(spark, model):
    rng = Random(9)
    sites = (
        [("www.uno.com", "es")] * 30
        + [("shop.co.uk", "de")] * 10
        + [("en.blog.de", "en")] * 20
    )
    sites += [
        (f"{index}.{suffix}", "en")
        for index in range(40)
        for suffix in ("com", "co.uk")
    ]
    sites += [(f"{index}.de", "de") for index in range(60)]
    background_rows = [
        (-1, prose(rng, 5, language), f"http://{host}/", language)
        for host, language in sites
    ]
    cases = [
        (AMBIGUOUS_TEXT, "https://user@WWW.uno.com:8080/x", None, "es"),
        (AMBIGUOUS_TEXT, "http://new.uno.com", None, "es"),
        (AMBIGUOUS_TEXT, "http://unseen.de/", None, "de"),
        (AMBIGUOUS_TEXT, "en.blog.de", None, "en"),
        (AMBIGUOUS_TEXT, "http://www.shop.co.uk/", None, "de"),
        (AMBIGUOUS_TEXT, "http://unseen.com/", None, "en"),
        (AMBIGUOUS_TEXT, "http://other.org/", "ES-mx", "es"),
        (None, None, "de", "de"),
        (prose(rng, 20, "de"), "http://www.uno.com/", "es", "de"),
        (prose(rng, 20, "ru"), "http://www.uno.com/", "es", "und"),
    ]
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        background_rows + [(doc_id, *case[:3]) for doc_id, case in enumerate(cases)],
    )
    result = identify_languages(
        pages_df, model, address="url", declared="declared"
    ).filter("doc_id >= 0")
    assert [language for _, language, *_ in collect_sorted_tuples(result)] == [
        case[3] for case in cases
    ]


def test_extracts_declared_language_from_html(spark):
    cases = {
        "<!DOCTYPE html><HTML class=\"a\" LANG='pt-BR'>": "pt",
        '<html xml:lang="fr">': "fr",
        '<html><meta content="de" http-equiv="Content-Language">': "de",
        '<html data-lang="es"><p lang="es">': None,
        None: None,
    }
    pages_df = create_df(spark, "n int, html string", enumerate(cases))
    assert [
        tag
        for _, tag in collect_sorted_tuples(
            pages_df.select("n", declared_language("html"))
        )
    ] == list(cases.values())


def test_edge_case_rows(awkward_docs, awkward_rows, model):
    predictions = collect_sorted_tuples(
        identify_languages(awkward_docs, model, address="host", declared="language")
    )
    assert len(predictions) == len(awkward_rows) and all(
        0 < confidence <= 1 for _, _, confidence, _ in predictions
    )
    languages_by_id = {
        doc_id: (language, text_language)
        for doc_id, language, _, text_language in predictions
    }
    assert [languages_by_id[doc_id] for doc_id in (23, 31, 40, 51)] == [
        ("en", "en")
    ] * 3 + [("und", "und")]
    assert [languages_by_id[doc_id][1] for doc_id in (1, 2, 3)] == [None] * 3


def test_filter_keeps_requested_languages_and_all_columns(spark, model):
    texts = [
        *(prose(Random(1), 9, language) for language in ("en", "de", "es", "ru")),
        "12 345 !?",
        "",
        None,
    ]
    docs_df = with_conflicting_columns(create_df(spark, PAGES_SCHEMA, enumerate(texts)))
    assert collect_sorted_tuples(
        keep_languages(docs_df, model, ["en", "es"])
    ) == collect_sorted_tuples(docs_df.filter("doc_id IN (0, 2)"))


def test_empty_input_and_empty_training_set(spark, no_docs, model):
    assert identify_languages(no_docs, model).collect() == []
    untrained_model = train_language_model(create_df(spark, LABELLED_SCHEMA, []))
    assert collect_sorted_tuples(
        identify_languages(
            create_df(spark, PAGES_SCHEMA, [(1, "text")]), untrained_model
        )
    ) == [(1, "und", 1.0, "und")]
