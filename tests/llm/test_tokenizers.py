from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridmetrics.llm import count_tokens, decode_ids, encode_documents
from gridmetrics.llm.kernels.merges import (
    SPLIT_PATTERN,
    build_character_classes,
    encode_texts,
    split_texts,
)
from gridmetrics.llm.queries import PIECE_MODEL_FILE, get_tokenizer_path
from tests.llm.brute_force import byte_bpe_ids, sort_rows, sentencepiece_token_counts
from tests.llm.corpora import DOCS_SCHEMA
from tests.support.frames import create_df, collect_sorted_tuples

# Fragments that produce error-prone pre-tokenization boundaries when concatenated.
FRAGMENTS = [
    *"' 's 're 'll l e the é 7 42 ! ?! ▁ 東 🙂 ² <s>".split(),
    *" \n\t\r\x1c\x85\xa0\u2003\u0301",
    *(" " * 3, " " * 40, "\n\n", "-" * 45, "x" * 70),
]


def make_random_documents():
    rng = Random(7)
    weights = [1 / len(fragment) for fragment in FRAGMENTS]
    return [
        (doc_id, "".join(rng.choices(FRAGMENTS, weights, k=rng.randrange(150))))
        for doc_id in range(400)
    ]


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def kinds():
    return build_character_classes()


@pytest.mark.parametrize("max_common", [0, 100])
def test_token_counts_match_sentencepiece_for_each_join_strategy(
    spark, model_path, max_common
):
    docs = make_random_documents()
    assert collect_sorted_tuples(
        count_tokens(create_df(spark, DOCS_SCHEMA, docs), model_path, max_common)
    ) == sentencepiece_token_counts(docs, model_path)


def test_token_counts_match_sentencepiece_on_edge_case_rows(
    awkward_docs, awkward_rows, model_path
):
    assert collect_sorted_tuples(
        count_tokens(awkward_docs, model_path, 50)
    ) == sort_rows(sentencepiece_token_counts(awkward_rows, model_path))


def test_rejects_model_that_normalizes_input(no_docs, model_path, tmp_path):
    # Synthetic model variant: the appended protobuf field enables removal of extra whitespace.
    (tmp_path / "model").write_bytes(
        Path(model_path).read_bytes() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError):
        count_tokens(no_docs, str(tmp_path / "model"))


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(max_codepoint=0x24F)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_split_texts_matches_regex(kinds, texts):
    expected = [list(map(len, regex.findall(SPLIT_PATTERN, text))) for text in texts]
    assert split_texts(kinds, pa.array(texts, pa.string())).to_pylist() == expected


def test_character_classes_match_reference_tokenizer(kinds, ranks):
    boundaries = np.flatnonzero(np.diff(kinds))
    characters = [
        chr(codepoint)
        for codepoint in [*boundaries, *(boundaries + 1), *range(0xE000, 0x34000, 7)]
    ]
    docs = list(
        enumerate(
            f"{character}'s 1{character} \n\n{character}" for character in characters
        )
    )
    texts = pa.array([text for _, text in docs])
    batch = {
        "text": texts,
        "lengths": split_texts(kinds, texts),
        "first": [0] * len(docs),
        "stop": [99] * len(docs),
    }
    actual = pa.Table.from_batches(encode_texts(ranks, kinds, [pa.record_batch(batch)]))
    assert list(enumerate(actual["ids"].to_pylist())) == byte_bpe_ids(docs, ranks)


@pytest.mark.parametrize(("chunk", "overlap"), [(9, 8), (23, 12)])
def test_token_ids_are_independent_of_chunk_boundaries(spark, ranks, chunk, overlap):
    docs = make_random_documents()
    assert collect_sorted_tuples(
        encode_documents(create_df(spark, DOCS_SCHEMA, docs), ranks, chunk, overlap)
    ) == byte_bpe_ids(docs, ranks)


def test_encode_decode_round_trip_on_edge_case_rows(awkward_docs, awkward_rows, ranks):
    encoded_df = encode_documents(
        awkward_docs, ranks, chunk_chars=150, overlap_chars=30
    )
    actual = collect_sorted_tuples(
        encoded_df.withColumn("text", decode_ids("ids", ranks).cast("string"))
    )
    texts = [text or "" for _, text in awkward_rows]
    assert actual == sort_rows(
        (*row, text) for row, text in zip(byte_bpe_ids(awkward_rows, ranks), texts)
    )


def test_replaces_invalid_utf8_bytes(spark, ranks):
    docs_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert collect_sorted_tuples(encode_documents(docs_df, ranks)) == byte_bpe_ids(
        [(0, "a\ufffdb")], ranks
    )


def test_decode_returns_raw_bytes_or_null_for_unknown_ids(spark, ranks):
    lead_byte_id = ranks[b"\xc3"]
    cases = [
        [lead_byte_id],
        [],
        None,
        [lead_byte_id, None],
        [-1],
        [10**6],
        [lead_byte_id] * 2,
    ]
    ids_df = create_df(spark, "n int, ids array<int>", enumerate(cases))
    decoded = [
        value
        for _, value in collect_sorted_tuples(
            ids_df.select("n", decode_ids("ids", ranks))
        )
    ]
    assert decoded == [b"\xc3", b"", None, None, None, None, b"\xc3\xc3"]


def test_empty_input(no_docs, ranks, model_path):
    assert (
        count_tokens(no_docs, model_path).collect()
        == encode_documents(no_docs, ranks).collect()
        == []
    )
