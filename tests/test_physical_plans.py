"""Tests for the physical plan properties needed to scale to large inputs."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from gridmetrics.operators.grid.boards import unpack_boards
from gridmetrics.operators.grid.heat_maps import build_tile_pyramid
from gridmetrics.operators.grid.passes import PASSES_PER_BATCH, neighborhood_filter
from gridmetrics.operators.grid.rules import STANDARD_RULE
from gridmetrics.operators.telemetry.requests import (
    parse_payloads,
    route_requests,
    validate_requests,
)
from gridmetrics.plans import (
    gateway,
    heat_maps,
    layers,
    metrics,
    neighborhoods,
    performance,
)
from gridmetrics.session import session_settings
from gridmetrics.sources.tables import BOARDS, CELL_READINGS, ENGINE_LIMITS, REQUEST_LOG


def get_explain_output(df) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_plan_node_names(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_explain_output(df), re.MULTILINE)


def get_shuffled_columns(df) -> list[set[str]]:
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_explain_output(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def unpacked_boards(spark, data_dir):
    return unpack_boards(BOARDS.load(spark, data_dir))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (metrics.read_metrics, 0),
        (unpacked_boards, 0),
        (neighborhoods.classify_cells, 1),
        (layers.subtract_cells, 1),
        (gateway.validate_requests, 1),
        (performance.run_summary, 1),
        (layers.verify_cells, 2),
        (heat_maps.gap_value_fill, 2),
    ],
)
def test_plans_have_expected_shuffles_and_no_python_udfs_or_cross_joins(
    spark, sample_dir, query, shuffles
):
    node_names = get_plan_node_names(query(spark, sample_dir))
    assert node_names.count("Exchange") == shuffles
    assert not [
        name
        for name in node_names
        if re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", name)
    ]


def test_batch_of_passes_has_same_shuffle_count_as_single_pass(spark, sample_dir):
    readings_df = CELL_READINGS.load(spark, sample_dir)
    for passes in (1, PASSES_PER_BATCH):
        assert (
            get_plan_node_names(
                neighborhood_filter(readings_df, STANDARD_RULE, passes=passes)
            ).count("Exchange")
            == 2
        )


def test_finest_zoom_levels_group_only_by_patch(spark, awkward_dir):
    plan = get_explain_output(
        build_tile_pyramid(CELL_READINGS.load(spark, awkward_dir), levels=2)
    )
    assert set(re.findall(r"Keys \[\d+\]: (.*)", re.sub(r"#\w+", "", plan))) == {
        "[grid_id, top, left]"
    }


def test_single_scan_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_explain_output(layers.intersect_cells(spark, sample_dir))
    assert "In(layer, [base,overlay])" in plan
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<grid_id:string,r:bigint,c:bigint,layer:string>"
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_gap_fill_shuffles_aggregated_patches_once_and_never_individual_cells(
    spark, awkward_dir, broadcast_limit
):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        shuffles = get_shuffled_columns(heat_maps.gap_value_fill(spark, awkward_dir))
    assert sum("values" in columns for columns in shuffles) == 1
    assert not any(columns & {"item", "v", "buf"} for columns in shuffles)


def test_filtering_parsed_lines_does_not_reparse_json(spark, sample_dir):
    parsed_df = metrics.read_metrics(spark, sample_dir)
    assert get_explain_output(parsed_df.where("valid")).count(
        "from_json"
    ) == get_explain_output(parsed_df).count("from_json")


def test_raw_payloads_are_not_shuffled_for_routing(spark, sample_dir):
    log_df = REQUEST_LOG.load(spark, sample_dir)
    plan = get_explain_output(
        route_requests(
            validate_requests(
                parse_payloads(log_df), ENGINE_LIMITS.load(spark, sample_dir)
            )
        )
    )
    (exchange_input,) = re.findall(r"\) Exchange\nInput .*", plan)
    assert re.search(r"payload#\d+,", plan)[0] not in exchange_input
    assert "Sort" not in plan


def test_hot_spot_ranking_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert (
        get_plan_node_names(heat_maps.hot_spot_ranking(spark, sample_dir)).count(
            "WindowGroupLimit"
        )
        == 2
    )
