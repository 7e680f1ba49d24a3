"""Set operations and comparisons between layers, snapshots and days, using bitwise operations on blocks."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions.bitmaps import (
    PATCH_SIZE,
    shift_window_down,
    shift_window_right,
    sum_bit_counts,
    clear_bits,
)
from gridmetrics.functions.coordinates import offset_array
from gridmetrics.functions.times import utc_day
from gridmetrics.operators.grid.blocks import (
    to_single_cell_blocks,
    pack_blocks,
    align_block_layers,
    unpack_blocks,
)
from gridmetrics.operators.grid.keys import BLOCK_KEY, GRID_KEY, TILE_KEY
from gridmetrics.operators.grid.tiles import Tiling
from gridmetrics.operators.relational import collect_items, join_dimension
from gridmetrics.sources.scratch import materialize

LAYERS_PER_BUCKET = 256

_SHIFT_TILE_SIZE = 256


@dataclass(frozen=True)
class LayerPair:
    """Two layers aligned on the block key, stored as the bitmap columns ``a`` and ``b``."""

    blocks: DataFrame

    @classmethod
    def of(cls, a: DataFrame, b: DataFrame) -> "LayerPair":
        """Create a pair from two DataFrames of cells."""
        return cls(
            align_block_layers(
                GRID_KEY, a=to_single_cell_blocks(a), b=to_single_cell_blocks(b)
            )
        )

    @classmethod
    def within(cls, readings: DataFrame, layer_a: str, layer_b: str) -> "LayerPair":
        """Create a pair from two values of a table's ``layer`` column in a single scan."""
        layer = F.col("layer")
        a_bits, b_bits = (
            F.bit_or(F.when(layer == name, F.col("bits")).otherwise(0))
            for name in (layer_a, layer_b)
        )
        blocks = to_single_cell_blocks(
            readings.filter(layer.isin(layer_a, layer_b)), [*GRID_KEY, "layer"]
        )
        return cls(blocks.groupBy(*BLOCK_KEY).agg(a_bits.alias("a"), b_bits.alias("b")))

    def union(self) -> DataFrame:
        """Return the cells in either layer."""
        return self._cells(F.col("a").bitwiseOR(F.col("b")))

    def intersection(self) -> DataFrame:
        """Return the cells in both layers."""
        return self._cells(F.col("a").bitwiseAND(F.col("b")))

    def difference(self) -> DataFrame:
        """Return the cells of the first layer that are not in the second."""
        return self._cells(clear_bits(F.col("a"), F.col("b")))

    def _cells(self, bits: Column) -> DataFrame:
        return unpack_blocks(self.blocks.withColumn("bits", bits))


def union_cells(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return the cells in either DataFrame."""
    return LayerPair.of(a, b).union()


def intersect_cells(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return the cells in both DataFrames."""
    return LayerPair.of(a, b).intersection()


def subtract_cells(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return the cells of ``a`` that are not in ``b``."""
    return LayerPair.of(a, b).difference()


def verify_cells(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Reconcile actual and expected cells per grid. ``ok`` requires identical cell sets, not just equal counts."""
    actual_bits = F.col("found")
    expected_bits = F.col("wanted")
    return (
        align_block_layers(
            GRID_KEY,
            found=to_single_cell_blocks(actual),
            wanted=to_single_cell_blocks(expected),
        )
        .groupBy(*GRID_KEY)
        .agg(
            sum_bit_counts(actual_bits).alias("n_actual"),
            sum_bit_counts(expected_bits).alias("n_expected"),
            sum_bit_counts(clear_bits(expected_bits, actual_bits)).alias("n_missing"),
            sum_bit_counts(clear_bits(actual_bits, expected_bits)).alias("n_extra"),
        )
        .withColumn("ok", (F.col("n_missing") == 0) & (F.col("n_extra") == 0))
    )


def compute_layer_overlap(
    readings: DataFrame, layers_per_bucket: int = LAYERS_PER_BUCKET
) -> DataFrame:
    """Compute the sizes, intersection size and Jaccard index for each pair of non-empty layers in a grid.

    Layers are paired as block bitmaps rather than as individual cells, so a block yields no more pairs than
    the report has rows for that grid. Grids with many layers hash them into buckets, and each bucket pair is
    processed independently, so that neither row size nor task size grows with the number of layers.
    """
    pair_key = [*GRID_KEY, "layer_a", "layer_b"]
    bitmaps = materialize(pack_blocks(readings, [*GRID_KEY, "layer"]))
    layer_sizes = materialize(
        bitmaps.groupBy(*GRID_KEY, "layer").agg(
            sum_bit_counts(F.col("bits")).alias("n")
        )
    )
    bucket_counts = layer_sizes.groupBy(*GRID_KEY).agg(
        F.ceil(F.count("*") / layers_per_bucket).alias("buckets")
    )
    bucket_counts = materialize(bucket_counts.filter(F.col("buckets") > 1))

    intersection_size = sum_bit_counts(
        F.col("bits_a").bitwiseAND(F.col("bits_b"))
    ).alias("n_both")
    overlaps = (
        _build_layer_pairs(bitmaps, BLOCK_KEY, "bits", bucket_counts)
        .groupBy(*pair_key)
        .agg(intersection_size)
    )
    jaccard = F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))
    return (
        _build_layer_pairs(layer_sizes, GRID_KEY, "n", bucket_counts)
        .join(overlaps, pair_key, "left")
        .fillna({"n_both": 0})
        .select(*pair_key, "n_a", "n_b", "n_both", jaccard.alias("jaccard"))
    )


def _build_layer_pairs(
    df: DataFrame, key_cols: Sequence[str], value_col: str, bucket_counts: DataFrame
) -> DataFrame:
    """Pair the rows that share ``key_cols``, with ``layer_a < layer_b`` and each side's ``value_col``."""
    num_buckets = F.coalesce("buckets", F.lit(1))
    bucket = F.col("bucket")
    other_bucket = F.col("other")
    bucketed = (
        join_dimension(df, bucket_counts, GRID_KEY)
        .withColumn("bucket", F.pmod(F.xxhash64("layer"), num_buckets))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
        .withColumns(
            {
                "low": F.least(bucket, other_bucket),
                "high": F.greatest(bucket, other_bucket),
            }
        )
        .withColumn("item", F.struct("layer", "bucket", value_col))
    )
    items_a, items_b = (
        F.inline("items").alias(
            f"layer_{side}", f"bucket_{side}", f"{value_col}_{side}"
        )
        for side in "ab"
    )
    matches_bucket_pair = F.col("bucket_a") + F.col("bucket_b") == F.col("low") + F.col(
        "high"
    )
    bucket_pairs = collect_items(bucketed, [*key_cols, "low", "high"], expands=True)
    return (
        bucket_pairs.select("*", items_a)
        .select("*", items_b)
        .filter((F.col("layer_a") < F.col("layer_b")) & matches_bucket_pair)
    )


def compute_daily_turnover(readings: DataFrame) -> DataFrame:
    """Count the cells that ``appeared``, ``stayed`` and ``vanished`` since the previous day, per grid and UTC day."""
    group_cols = [*GRID_KEY, "day"]
    bits = F.col("bits")
    today = F.col("today")
    yesterday = F.col("yesterday")
    return (
        to_single_cell_blocks(
            readings.withColumn("day", utc_day(F.col("ts"))), group_cols
        )
        .withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy(*BLOCK_KEY, F.date_add("day", "age").alias("day"))
        .agg(
            F.bit_or(bits * (1 - F.col("age"))).alias("today"),
            F.bit_or(bits * F.col("age")).alias("yesterday"),
        )
        .groupBy(*group_cols)
        .agg(
            sum_bit_counts(clear_bits(today, yesterday)).alias("appeared"),
            sum_bit_counts(today.bitwiseAND(yesterday)).alias("stayed"),
            sum_bit_counts(clear_bits(yesterday, today)).alias("vanished"),
        )
    )


def find_best_shift(cells: DataFrame, snapshot: DataFrame, radius: int) -> DataFrame:
    """Find the offset within ``radius`` that maximizes the overlap of a grid's shifted cells with its snapshot.

    Ties are broken by smallest Manhattan distance, then ``dr``, then ``dc``. ``identical`` is true if the
    snapshot is an exact translation of the grid. Only grids with cells in both inputs are reported.
    """
    if not 0 <= radius < PATCH_SIZE:
        raise ValueError(f"radius must be in 0..{PATCH_SIZE - 1}, got {radius}")
    cell_bits = F.col("own")
    dr = F.col("dr")
    dc = F.col("dc")

    def shift_vertically(col: int) -> Column:
        above, middle, below = (F.col(f"saved_{3 * row + col}") for row in range(3))
        return F.when(
            dr < 0, shift_window_down(above, middle, dr + PATCH_SIZE)
        ).otherwise(shift_window_down(middle, below, dr))

    def count_matches(offset: int) -> Column:
        col, offset_in_block = divmod(offset + PATCH_SIZE, PATCH_SIZE)
        return sum_bit_counts(
            cell_bits.bitwiseAND(
                shift_window_right(
                    F.col(f"band_{col}"), F.col(f"band_{col + 1}"), offset_in_block
                )
            )
        )

    scores = (
        _with_surrounding_blocks(cells, snapshot)
        .filter(cell_bits.bitwiseOR(F.col("saved_4")) != 0)
        .withColumn("dr", F.explode(F.sequence(F.lit(-radius), F.lit(radius))))
        .withColumns({f"band_{col}": shift_vertically(col) for col in range(3)})
        .groupBy(*GRID_KEY, "dr")
        .agg(
            sum_bit_counts(cell_bits).alias("n_cells"),
            sum_bit_counts(F.col("saved_4")).alias("n_saved"),
            F.array(*map(count_matches, range(-radius, radius + 1))).alias("matches"),
        )
        .filter((F.col("n_cells") > 0) & (F.col("n_saved") > 0))
        .select("*", F.posexplode("matches").alias("index", "matched"))
        .filter(F.col("matched") == F.array_max("matches"))
        .withColumn("dc", F.col("index") - radius)
        .withColumn("identical", F.col("matched") == F.greatest("n_cells", "n_saved"))
    )
    sort_key = F.struct(-F.col("matched"), F.abs(dr) + F.abs(dc), dr, dc)
    best_shift = F.min_by(F.struct("dr", "dc", "matched", "identical"), sort_key)
    return (
        scores.groupBy(*GRID_KEY)
        .agg(best_shift.alias("best"))
        .select(*GRID_KEY, "best.*")
    )


def _with_surrounding_blocks(cells: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return each block's bitmap (``own``) and the 3 x 3 snapshot blocks around it (``saved_0`` to ``saved_8``)."""
    block_index, own_index = F.col("place"), 9
    # Replicate and merge blocks within each tile's task to avoid shuffling nine copies of every block.
    tiling = Tiling.around_origin(_SHIFT_TILE_SIZE, halo=PATCH_SIZE)
    aligned = align_block_layers(
        GRID_KEY,
        own=to_single_cell_blocks(cells),
        saved=to_single_cell_blocks(snapshot),
    )
    replicated = (
        tiling.spread(aligned, "top", "left")
        .repartition(*TILE_KEY)
        .select(
            "*",
            F.posexplode(offset_array([*product((1, 0, -1), repeat=2), (0, 0)])).alias(
                "place", "step"
            ),
        )
        .withColumns(
            {
                "top": F.col("top") + PATCH_SIZE * F.col("step.dr"),
                "left": F.col("left") + PATCH_SIZE * F.col("step.dc"),
                "bits": F.when(block_index == own_index, F.col("own")).otherwise(
                    F.col("saved")
                ),
            }
        )
        .filter((F.col("bits") != 0) & tiling.owns("top", "left"))
    )

    def merge_bits_at(index: int) -> Column:
        return F.bit_or(F.when(block_index == index, F.col("bits")).otherwise(0))

    snapshot_cols = (
        merge_bits_at(index).alias(f"saved_{index}") for index in range(own_index)
    )
    return replicated.groupBy(*TILE_KEY, "top", "left").agg(
        merge_bits_at(own_index).alias("own"), *snapshot_cols
    )
