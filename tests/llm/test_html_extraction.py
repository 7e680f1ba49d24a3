"""Tests for HTML main-text extraction. All pages, including the malformed ones, are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridmetrics.llm import extract_main_text, train_block_classifier
from gridmetrics.llm.html_extraction import default_block_classifier
from gridmetrics.llm.kernels.blocks import (
    FEATURES,
    extract_main_texts,
    extract_page_blocks,
)
from gridmetrics.llm.labelled_pages import generate_labelled_pages
from tests.llm.corpora import with_conflicting_columns
from tests.support.frames import create_df, collect_sorted_tuples

FIRST_PARAGRAPH = "The council met on Monday and, after a debate that lasted well into the night, agreed to rebuild the bridge."
SECOND_PARAGRAPH = "Work starts in spring and is expected to take two years, during which a ferry will carry people across."
READER_COMMENT = "I have lived here for forty years and I can tell you that they promise a new bridge before every election."
COOKIE_NOTICE = "We use cookies to improve your visit, and by staying on this site you agree that we may store them."
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "Local news", "Sport", "About us")
)
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>At last.</p><p>{SECOND_PARAGRAPH.replace('a ferry', '<a href=/f>a ferry</a>')}</p>"
ARTICLE_HTML = f"<h1>New bridge</h1>{BODY_HTML}"
HTML_FRAGMENTS = [
    "<a href>",
    *"<p> </p> </a> <li> <td> <tr> </tr> <b> </b> <nav> </nav> <br> < > x &".split(),
]

LAYOUTS = {
    "semantic": f"""<header><h1>Daily Post</h1><nav><ul>{MENU_HTML}</ul></nav></header><div role=dialog>{COOKIE_NOTICE}</div>
        <main><article><header><h1>New bridge</h1></header>{BODY_HTML}<aside>{COOKIE_NOTICE}</aside><footer>Filed in News</footer>
        <section class=comments><article><p>{READER_COMMENT}<p>{READER_COMMENT}<p>{READER_COMMENT}</article></section></article>
        <p>{COOKIE_NOTICE}</p></main><footer>{COOKIE_NOTICE}</footer>""",
    "blog": f"""<body class="has-sidebar"><div id=page><div class=site-header>Daily Post</div>
        <div class="post tag-social"><div class=entry-header><h1>New bridge</h1></div>
        <div class=entry-content>{BODY_HTML}<div class=shareButtons>Tell a friend</div></div></div>
        <ol class=commentlist><li><div class=content>{READER_COMMENT}</div></ol><div id=sidebar>{COOKIE_NOTICE}</div></div>""",
    "wrapped in a form": f"""<form><div class=nav><ul>{MENU_HTML}</ul></div><div id=content>{ARTICLE_HTML}
        <label>Name</label><input><button>Send</button></div><div class=footer>{COOKIE_NOTICE}</div></form>""",
    "meaningless classes": f"""<div class=x1><ul>{MENU_HTML}</ul></div><div class=x2>{COOKIE_NOTICE}</div><div class=x3>
        <div class=x4>{ARTICLE_HTML}<ul>{MENU_HTML}</ul></div><div class=x5><div><p>Sam says:<p>{READER_COMMENT}</div></div></div>
        <div class=x6>All rights reserved.</div>""",
    "sections": f"""<div><ul>{MENU_HTML}</ul></div><div><div><h1>New bridge</h1></div>
        <div class=s><p>{FIRST_PARAGRAPH}<p>At last.</div><div class=s><p>{SECOND_PARAGRAPH}</div></div><div>{COOKIE_NOTICE}</div>""",
    "table": f"<table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}<td>Buy now!<tr><td>Copyright 1999</table>",
    "flat": f"<ul>{MENU_HTML}</ul>{ARTICLE_HTML}<ul>{MENU_HTML}</ul><p>Copyright 1999</p>",
}


def extract_texts(*pages):
    return extract_main_texts(
        default_block_classifier(), pa.array(pages, pa.string())
    ).to_pylist()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(layout):
    assert extract_texts(LAYOUTS[layout]) == [
        f"New bridge {FIRST_PARAGRAPH} At last. {SECOND_PARAGRAPH}"
    ]


def test_classifier_is_accurate_on_held_out_pages_and_uses_neighbour_features():
    pages, expected_texts = zip(*generate_labelled_pages(200, seed=1))
    extracted_words = " ".join(extract_texts(*pages)).split()
    expected_words = " ".join(expected_texts).split()
    true_positives = extracted_words.count(expected_words[0])
    assert true_positives > 0.98 * len(expected_words) and true_positives > 0.98 * len(
        extracted_words
    )
    used_features = {
        FEATURES[index] for index in default_block_classifier().features_used()
    }
    assert {"words", "link_density"} <= used_features
    assert used_features & {
        "previous_words",
        "previous_link_density",
    } and used_features & {"next_words", "next_link_density"}


def test_computes_block_and_neighbour_features():
    texts, features = extract_page_blocks(
        "<p>one</p><p>ab <a href=x>cd</a></p><p><a href=y>a b c</a>"
    )
    assert texts == ["one", "ab cd", "a b c"]
    assert features[1, :6].tolist() == [2, 0.5, 1, 0, 3, 1]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>un<b>believ</b>able<br>news\n\t here</p><p>next",
            "unbelievable news here next",
        ),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#xE9;&eacute; &bogus; 1 < 2",
            "<b> &amp; ééé &bogus; 1 < 2",
        ),
        (
            '<p title="a > b">x<!-- <p>y --><script>a = "</p>"</script><STYLE>p {}</STYLE>z',
            "xz",
        ),
        (
            '<p>shown<span hidden>not<span>at</span>all</span></p><p style="display: none">no</p><svg/>too',
            "shown too",
        ),
        ("<p><b>never closed</div></i><p>second<!-- cut off", "never closed second"),
        (f"<p>&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd"),
    ],
    ids=[
        "inline",
        "references",
        "unrendered",
        "hidden",
        "unbalanced",
        "long references",
    ],
)
def test_parses_markup(markup, text):
    assert extract_texts(f"<article><h1>Title</h1>{markup}") == [f"Title {text}"]


@pytest.mark.parametrize(
    "piece",
    ["<div>a ", "<b><p>a</i>", "<a href='", "<!--", "<script ", "<", "</b>", "<li><i>"],
)
def test_parses_pathological_pages_in_linear_time(piece):
    assert len(extract_texts(piece * 40_000)) == 1


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_arbitrary_malformed_html(fragments):
    (text,) = extract_texts("".join(fragments))
    assert text == " ".join(text.split())


def test_edge_case_rows(spark):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}</p>' * 5000}"
    rows = [
        (None, LAYOUTS["flat"]),
        (1, None),
        (2, ""),
        (3, "<nav>menu</nav>"),
        (4, long_page),
        (4, long_page),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id long, html string, text string", rows)
    )
    expected_texts = [
        *extract_texts(LAYOUTS["flat"]),
        "",
        "",
        "",
        *[" ".join([FIRST_PARAGRAPH] * 5000)] * 2,
    ]
    actual = collect_sorted_tuples(
        extract_main_text(pages_df).select("page_id", "text", "content")
    )
    assert actual == [
        (page_id, text, "mine") for (page_id, _), text in zip(rows, expected_texts)
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_trains_classifier_on_custom_labels(spark):
    schema = "html string, text string"
    menu_text = "Home Local news Sport About us"
    classifier = train_block_classifier(
        create_df(spark, schema, [(LAYOUTS["table"], menu_text)] * 9 + [(None, "x")]), 5
    )
    pages_df = create_df(spark, schema, [(LAYOUTS["semantic"],)])
    assert collect_sorted_tuples(extract_main_text(pages_df, classifier)) == [
        (menu_text,)
    ]
    assert collect_sorted_tuples(
        extract_main_text(
            pages_df, train_block_classifier(create_df(spark, schema, []))
        )
    ) == [("",)]
