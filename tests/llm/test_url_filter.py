"""URL filter tests. All URLs are synthetic."""

import re
from random import Random

from gridmetrics.llm import judge_urls
from gridmetrics.llm.queries import URL_RULES
from tests.llm.brute_force import url_verdict
from tests.llm.corpora import with_conflicting_columns
from tests.support.frames import create_df, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def test_standard_rules_on_edge_case_urls(spark, capsys):
    cases = [
        (
            "https://WWW.Example.com/en/1?x#y",
            ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ),
        (
            "http://a.b.example.com/en/",
            ("a.b.example.com", "/en/", "example.com/en/", "block"),
        ),
        (
            "http://awww.example.com/en/",
            ("awww.example.com", "/en/", "example.com/en/", "block"),
        ),
        ("http://notexample.com/en/", ("notexample.com", "/en/", "com/", "allow")),
        ("http://www.example.com/EN/", ("www.example.com", "/EN/", "com/", "allow")),
        ("http://example.com?next=/en/", ("example.com", "", None, "allow")),
        ("http://example.com:80/en/", ("example.com:80", "/en/", None, "allow")),
        ("x://net/fr/\n://a.com/", ("net", "/fr/\n://a.com/", "net/fr/", "block")),
        (
            f"http://É.NET/es/{'é' * 50_000}",
            ("É.net", f"/es/{'é' * 50_000}", "net/es/", "block"),
        ),
        *((url, ("", "", None, "allow")) for url in ("example.com/en/", "", None)),
    ]
    rows = [(page_id, url) for page_id, (url, _) in enumerate(cases)]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, [(None, cases[1][0])] * 2 + rows)
    )
    verdicts_df = judge_urls(pages_df, create_df(spark, RULES_SCHEMA, URL_RULES))
    assert [row[1:] for row in collect_sorted_tuples(verdicts_df)] == [
        cases[1][1]
    ] * 2 + [expected for _, expected in cases]
    verdicts_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|Broadcast", capsys.readouterr().out
    )


def test_nested_rules_and_skewed_host_across_range_partitions(spark):
    rng = Random(5)

    def make_host_and_path(max_depth):
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é", "x" * 60], k=rng.randint(1, max_depth))
        )
        return host, "".join(
            rng.choices(["/", "/a", "/b" * 20], k=rng.randint(0, max_depth))
        )

    rules = [
        (*make_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    urls = [
        "http://" + ("a.a/a" if page_id % 3 == 0 else "".join(make_host_and_path(5)))
        for page_id in range(1500)
    ]
    verdicts_df = judge_urls(
        create_df(spark, PAGES_SCHEMA, enumerate(urls)),
        create_df(spark, RULES_SCHEMA, rules),
        default="block",
    )
    assert collect_sorted_tuples(verdicts_df) == [
        (page_id, *url_verdict(url, rules, "block")) for page_id, url in enumerate(urls)
    ]


def test_incomplete_and_conflicting_rules(spark):
    rules = [
        ("A.org", None, "allow"),
        ("a.org", "", "block"),
        (None, "/", "block"),
        ("b.org", "/", None),
    ]
    verdicts_df = judge_urls(
        create_df(spark, PAGES_SCHEMA, [(1, "http://a.org"), (2, "http://b.org/")]),
        create_df(spark, RULES_SCHEMA, rules),
    )
    assert collect_sorted_tuples(verdicts_df) == [
        (1, "a.org", "", "a.org", "block"),
        (2, "b.org", "/", None, "allow"),
    ]


def test_empty_input(spark):
    assert (
        judge_urls(
            create_df(spark, PAGES_SCHEMA, []), create_df(spark, RULES_SCHEMA, [])
        ).collect()
        == []
    )
