from random import Random
from unittest.mock import patch

import duckdb
from pyspark.sql import functions as F

from gridmetrics.llm import documents, drop_exact_duplicates, exact_duplicates
from gridmetrics.llm.queries import EXACT_DEDUP_SQL
from gridmetrics.llm.splitters import Splitters, salted_sort_key, sample_for_ranges
from tests.llm.corpora import DOCS_SCHEMA
from tests.support.frames import assert_same_rows, create_df, collect_sorted_tuples


def assert_equals_sql(docs_df):
    connection = duckdb.connect()
    connection.register("documents", docs_df.select("doc_id", "text").toArrow())
    assert_same_rows(
        exact_duplicates(docs_df).drop("variant"),
        connection.sql(EXACT_DEDUP_SQL).to_arrow_table(),
    )


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark):
    docs = [
        (1, "ab"),
        (2, "a\tb"),
        (3, "a b"),
        (None, "ab "),
        (4, "a\N{NO-BREAK SPACE}b"),
        (5, "AB"),
    ]
    result = exact_duplicates(create_df(spark, DOCS_SCHEMA, docs)).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    assert collect_sorted_tuples(result) == [
        (None, 2, 4, False),
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]


def test_edge_case_rows(awkward_docs):
    assert_equals_sql(awkward_docs)


def test_merges_duplicate_groups_across_range_partitions(spark):
    rng = Random(4)
    shared_prefix = "the same first hundred bytes " * 4
    texts = [
        f"{shared_prefix}{rng.choice(['hot', 'h ot', 'warm', rng.random()])}"
        for _ in range(3000)
    ]
    assert_equals_sql(create_df(spark, DOCS_SCHEMA, enumerate(texts)))


def test_splitters_distribute_hot_key_and_report_its_ranges(spark):
    keys_df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, "5 hot").otherwise(F.hex("id"))
    )
    sort_key = salted_sort_key(F.col("key"), "id")
    splitters = Splitters.from_sample(sample_for_ranges(keys_df).select(sort_key))
    bucketed_df = keys_df.withColumn("range", splitters.range_of(sort_key))
    assert (
        max(
            count
            for _, count in collect_sorted_tuples(bucketed_df.groupBy("range").count())
        )
        < 9000 / 5
    )
    assert bucketed_df.filter(
        ~F.col("range").between(*splitters.ranges_of_prefix(F.col("key")))
    ).isEmpty()


def test_drop_duplicates_preserves_schema_and_keeps_one_copy_of_identical_rows(
    awkward_docs,
):
    with patch.object(documents, "MAX_BROADCAST_KEYS", 0):
        deduplicated_df = drop_exact_duplicates(awkward_docs)
    assert deduplicated_df.schema.simpleString() == awkward_docs.schema.simpleString()
    assert deduplicated_df.exceptAll(awkward_docs).isEmpty()
    expected_ids = [
        None,
        -(2**63),
        3,
        4,
        22,
        23,
        24,
        30,
        30,
        40,
        41,
        42,
        43,
        49,
        50,
        51,
        52,
        2**63 - 1,
    ]
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df.select("doc_id"))
    ] == expected_ids


def test_empty_input(no_docs):
    assert drop_exact_duplicates(no_docs).collect() == []
