"""URL allowlist and blocklist filtering, implemented as a sort-merge range join using only built-in functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.llm.documents import spread, text_or_empty
from gridmetrics.llm.splitters import (
    END_OF_PREFIX,
    Splitters,
    salted_sort_key,
    sample_for_ranges,
)
from gridmetrics.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Assign each ``page_id, url`` row the verdict of the longest matching rule in ``rules``.

    A ``host, path, verdict`` rule matches its host and all subdomains when its path is a prefix of the URL's.
    Returns one row per input row: ``page_id``, ``host``, ``path``, the matched ``rule`` (its host and path
    concatenated) and the ``verdict``, which is ``default`` if no rule matches. The host is everything between
    the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lowercased.

    Reversing a host's labels makes it a prefix of all its subdomains, and a prefix corresponds to an interval
    of sorted keys. One sweep finds the rule hosts that match each URL, and a second finds the longest matching
    path for each of those hosts. Neither side is broadcast, so ``rules`` can be as large as ``pages``.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. Ties between rules of
    equal length go to the longer host, then to ``block``. Rules without a host or verdict are ignored, and rules
    without a path match any path. Duplicate pages are preserved, extra columns are ignored, and empty input
    produces empty output.
    """
    url = text_or_empty("url")
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    urls = pages.select("page_id", _lower_ascii(host).alias("host"), path.alias("path"))
    canonical_rules = materialize(_canonicalize_rules(rules))

    host_prefixes = canonical_rules.select(F.col("site").alias("prefix")).distinct()
    host_matches = _match_prefixes(
        urls.withColumn("key", _site_key(F.col("host"))), host_prefixes
    ).drop("key")
    # Materialize the generated row IDs so that task retries cannot change them.
    host_matches = materialize(
        host_matches.withColumn("row", F.monotonically_increasing_id())
    )

    page_columns = ["row", "page_id", "host", "path"]
    candidates = host_matches.select(
        *page_columns, F.explode("stack.prefix").alias("site")
    )
    path_matches = _match_prefixes(
        candidates.select(*page_columns, _path_key().alias("key")),
        canonical_rules.select(_path_key().alias("prefix"), "rule"),
    )
    best_matches = path_matches.groupBy(*page_columns).agg(
        F.max(F.try_element_at("stack", F.lit(-1))["rule"]).alias("best")
    )
    unmatched_pages = host_matches.filter(F.array_size("stack") == 0).select(
        *page_columns
    )
    return best_matches.unionByName(unmatched_pages, allowMissingColumns=True).select(
        *page_columns[1:],
        F.col("best.name").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _canonicalize_rules(rules: DataFrame) -> DataFrame:
    """Normalize rules and deduplicate by ``site`` and ``path``. A greater ``rule`` struct takes precedence."""
    host = F.col("host")
    name = F.concat("host", "path")
    rule = F.struct(
        F.length(name).alias("length"),
        F.length(host).alias("depth"),
        name.alias("name"),
        "verdict",
    )
    return (
        rules.select(
            _lower_ascii(host).alias("host"),
            text_or_empty("path").alias("path"),
            "verdict",
        )
        .filter((host != "") & F.col("verdict").isNotNull())
        .groupBy(_site_key(host).alias("site"), "path")
        .agg(F.max(rule).alias("rule"))
    )


def _match_prefixes(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add a ``stack`` column to ``points`` listing the ``intervals`` whose ``prefix`` matches each ``key``.

    Prefixes must be distinct. Points and interval endpoints are sorted together. Prefix intervals can nest but
    never partially overlap, so each is pushed at its start and popped at its end, and the stack lists the
    shortest prefix first. Keys are range-partitioned and each range is swept independently, with intervals
    replicated to every range they overlap.
    """
    salted_points = points.withColumn(
        "position", salted_sort_key(F.col("key"), *points.columns)
    )
    positions = salted_points.select("position").union(
        intervals.select(salted_sort_key(F.col("prefix"), "prefix"))
    )
    splitters = Splitters.from_sample(sample_for_ranges(positions))

    start = F.col("prefix").cast("binary")
    push_event = F.struct(start.alias("at"), F.lit(1).alias("step"))
    pop_event = F.struct(
        F.concat(start, F.lit(END_OF_PREFIX)).alias("at"), F.lit(-1).alias("step")
    )
    overlapping_ranges = F.sequence(*splitters.ranges_of_prefix(F.col("prefix")))
    interval_events = intervals.withColumn(
        "range", F.explode(overlapping_ranges)
    ).select(
        "range",
        F.struct(*intervals.columns).alias("interval"),
        F.inline(F.array(push_event, pop_event)),
    )
    point_events = salted_points.select(
        *points.columns,
        splitters.range_of(F.col("position")).alias("range"),
        F.col("key").cast("binary").alias("at"),
        F.lit(0).alias("step"),
    )

    sweep_window = Window.partitionBy("range").orderBy("at", F.desc("step"))
    cumulative_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    stack_height = F.sum("step").over(cumulative_window).cast("int")
    max_stack_height = (
        interval_events.select(stack_height.alias("height"))
        .agg(F.max("height"))
        .first()[0]
        or 1
    )

    def interval_at_level(level: int) -> Column:
        is_push_at_level = (F.col("step") == 1) & (F.col("height") == level)
        return F.last(
            F.when(is_push_at_level, F.col("interval")), ignorenulls=True
        ).over(cumulative_window)

    return (
        spread(
            point_events.unionByName(interval_events, allowMissingColumns=True), "range"
        )
        .withColumn("height", stack_height)
        .withColumn(
            "stack",
            F.slice(
                F.array(*map(interval_at_level, range(1, max_stack_height + 1))),
                1,
                "height",
            ),
        )
        .filter(F.col("step") == 0)
        .select(*points.columns, "stack")
    )


def _site_key(host: Column) -> Column:
    """``com.example.www.`` for ``www.example.com``. The last dot keeps ``examples.com`` out of ``example.com``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key() -> Column:
    return F.concat("site", F.lit("/"), "path")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
