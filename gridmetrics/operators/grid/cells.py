"""Aggregate raw readings into cells and compute per-grid summaries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions.bitmaps import sum_bit_counts
from gridmetrics.functions.coordinates import cell_index
from gridmetrics.functions.numbers import all_not_null, floor_div
from gridmetrics.functions.times import HOUR_US, micros_between
from gridmetrics.operators.copies import SkewedKeyPartitioner
from gridmetrics.operators.grid.blocks import (
    pack_bounded_blocks,
    pack_blocks,
    unpack_blocks,
)
from gridmetrics.operators.grid.extents import (
    Extents,
    is_valid_position,
    with_extent,
    with_extent_preserving_partitions,
)
from gridmetrics.operators.grid.keys import (
    CELL_KEY,
    GRID_KEY,
    TILE_KEY,
    TILE_CORNER,
    ZONE_CORNER,
)
from gridmetrics.operators.grid.patches import pack_values, unpack_values
from gridmetrics.operators.grid.tiles import Tiling
from gridmetrics.session import get_shuffle_partitions

# Above this magnitude, double precision cannot reliably distinguish adjacent bins.
MAX_BINNED_VALUE = 1e15


def as_readings(
    df: DataFrame,
    grid: Column | str,
    row: Column | str,
    col: Column | str,
    value: Column | str | None = None,
) -> DataFrame:
    """Map a DataFrame with two integer coordinates to the readings schema. The integer ``value`` defaults to 1."""
    readings = df.select(grid, row, col, F.lit(1) if value is None else value).toDF(
        *CELL_KEY, "v"
    )
    return readings.withColumns(
        {name: F.col(name).cast("long") for name in ("r", "c", "v")}
    )


def bin_cells(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per occupied cell with its ``readings`` count, total ``v`` and any ``extra_aggs``.

    A null ``v`` is treated as 0. Supports streaming DataFrames.
    """
    total = F.sum(F.coalesce("v", F.lit(0))).alias("v")
    return (
        readings.filter(all_not_null(*CELL_KEY))
        .groupBy(*CELL_KEY)
        .agg(F.count("*").alias("readings"), total, *extra_aggs)
    )


def aggregate_cell_values(
    readings: DataFrame, extents: Extents = None, zones: Tiling | None = None
) -> DataFrame:
    """Return one ``grid_id, r, c, v`` row per occupied cell within its grid's extent.

    Equivalent to :func:`bin_cells` followed by :func:`clip_to_extents`, but shuffles and joins patches instead
    of individual cells. If ``zones`` (large tiles of whole patches) is given, each cell is replicated to every
    zone that contains it, halo included. The output then includes the zone's corner and a ``zone`` hash, and
    is partitioned by grid and ``zone``.
    """
    patches = pack_values(readings)
    patches_with_extent = (
        _repartition_by_zone(patches, zones, extents, readings)
        if zones
        else with_extent(patches, extents, readings)
    )
    return (
        unpack_values(patches_with_extent)
        .filter(is_valid_position())
        .drop("height", "width")
    )


def _repartition_by_zone(
    patches: DataFrame, zones: Tiling, extents: Extents, readings: DataFrame
) -> DataFrame:
    """Repartition the patches of ``readings`` by grid and zone, and join their grid extents.

    Patches expand into many cells, so the partition count is fixed to stop AQE from coalescing them by size.
    """
    zone_hash = F.xxhash64(*TILE_KEY)
    num_partitions = get_shuffle_partitions(patches.sparkSession)
    partitioned_patches = (
        zones.spread(patches, "top", "left")
        .repartition(num_partitions, *GRID_KEY, zone_hash)
        .withColumn("zone", zone_hash)
    )
    occupied_zones = zones.spread(readings.filter(all_not_null(*CELL_KEY))).select(
        *GRID_KEY, zone_hash.alias("zone")
    )
    patches_with_extent = with_extent_preserving_partitions(
        partitioned_patches, extents, occupied_zones, source=readings
    )
    return patches_with_extent.withColumnsRenamed(dict(zip(TILE_CORNER, ZONE_CORNER)))


def events_to_readings(
    events: DataFrame,
    grid: str,
    value: str,
    ts: str,
    value_step: float,
    hours: int,
    since: datetime,
) -> DataFrame:
    """Bin events into value-by-time heat maps, one per ``grid``. Each event becomes a reading with ``v = 1``.

    Row 1 starts at value 0 and column 1 at ``since``. Events with a null, NaN or out-of-range value are dropped.
    """
    row = F.floor(F.col(value) / value_step) + 1
    col = floor_div(micros_between(F.lit(since), F.col(ts)), hours * HOUR_US) + 1
    return as_readings(events.filter(F.abs(value) < MAX_BINNED_VALUE), grid, row, col)


def clip_to_extents(
    cells: DataFrame, extents: Extents, source: DataFrame | None = None
) -> DataFrame:
    """Filter to the rows within their grid's extent. All rows of unbounded grids are kept."""
    return (
        with_extent(cells, extents, source)
        .filter(is_valid_position())
        .drop("height", "width")
    )


def index_cells(cells: DataFrame, extents: Extents) -> DataFrame:
    """Return the in-bounds cells of bounded grids with their row-major index ``idx``."""
    bounded_cells = unpack_blocks(
        pack_bounded_blocks(cells, extents), [*GRID_KEY, "width"]
    )
    return bounded_cells.select(
        *CELL_KEY, cell_index(F.col("r"), F.col("c"), F.col("width")).alias("idx")
    )


def count_occupied_cells(cells: DataFrame) -> DataFrame:
    """Return the number of occupied cells, ``n_cells``, for each non-empty grid."""
    return (
        pack_blocks(cells)
        .groupBy(*GRID_KEY)
        .agg(sum_bit_counts(F.col("bits")).alias("n_cells"))
    )


def audit_readings(readings: DataFrame, grids: DataFrame) -> DataFrame:
    """Validate readings against the catalogue, returning one row per grid present in either input.

    Counts exact duplicates, rows with a null coordinate and rows outside the extent, and computes the
    bounding box of all non-null positions. Readings are shuffled once by grid, with salting for skewed
    grids, and are then deduplicated, validated and aggregated within each partition.
    """
    copies = F.col("copies")
    has_position = all_not_null("r", "c")
    counts = {
        "readings": F.sum(copies),
        "repeats": F.sum(copies - 1),
        "no_position": F.sum(F.when(~has_position, copies)),
        "outside": F.sum(F.when(has_position & ~is_valid_position(), copies)),
    }
    bounds = {
        f"{agg_func.__name__}_{axis}": agg_func(F.when(has_position, F.col(axis)))
        for axis in ("r", "c")
        for agg_func in (F.min, F.max)
    }
    partitioner = SkewedKeyPartitioner(
        readings.filter(all_not_null(*GRID_KEY)), GRID_KEY
    )
    grid_stats = (
        with_extent_preserving_partitions(
            partitioner.count_copies(), grids, partitioner.parts_of(grids), source=grids
        )
        .groupBy(*GRID_KEY)
        .agg(*(value.alias(name) for name, value in (counts | bounds).items()))
    )
    listed_grids = grids.select(*GRID_KEY, F.lit(True).alias("listed"))
    return listed_grids.join(grid_stats, GRID_KEY, "full").fillna(
        {"listed": False, **dict.fromkeys(counts, 0)}
    )
