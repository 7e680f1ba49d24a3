"""K-means clustering of grids by cell density."""

import json
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.operators.grid.keys import GRID_KEY
from gridmetrics.operators.grid.neighborhoods import compute_neighborhoods
from gridmetrics.operators.grid.rules import MAX_NEIGHBORS
from gridmetrics.sources.scratch import materialize

Centers = dict[int, list[float]]


def compute_density_profiles(cells: DataFrame) -> DataFrame:
    """Compute ``n_cells``, ``mean_neighbors`` and ``profile`` (fractions of cells with 0..8 neighbours) per grid."""
    fractions = (
        F.count_if(F.col("n") == n) / F.count("*") for n in range(MAX_NEIGHBORS + 1)
    )
    return (
        compute_neighborhoods(cells)
        .filter("occupied")
        .groupBy(*GRID_KEY)
        .agg(
            F.count("*").alias("n_cells"),
            F.avg("n").alias("mean_neighbors"),
            F.array(*fractions).alias("profile"),
        )
    )


def cluster_by_density(
    cells: DataFrame, clusters: int, tolerance: float = 0.02
) -> DataFrame:
    """Assign each grid a zero-based ``cluster`` ID using k-means on its density profile.

    Clusters are initialized from equal-width bins of ``mean_neighbors``. This needs no random seed, orders the
    clusters from sparse to dense, and ensures the result is no worse than those bins. Iteration stops when the
    relative cost reduction falls below ``tolerance``. Only the cluster centres are collected to the driver.
    """
    if clusters < 1 or tolerance <= 0:
        raise ValueError("clusters and tolerance must be positive")
    profiles = materialize(compute_density_profiles(cells))
    assignment = F.least(
        F.floor(F.col("mean_neighbors") * clusters / MAX_NEIGHBORS), F.lit(clusters - 1)
    )
    previous_cost = float("inf")
    while True:
        centers, cost = _compute_centers(profiles, assignment)
        if centers:
            assignment = _nearest_center(centers)
        if cost >= previous_cost * (1 - tolerance):
            return profiles.select(
                *GRID_KEY,
                "n_cells",
                "mean_neighbors",
                assignment.cast("int").alias("cluster")
            )
        previous_cost = cost


def _compute_centers(profiles: DataFrame, assignment: Column) -> tuple[Centers, float]:
    """Return the mean profile of each cluster and the total within-cluster sum of squared distances."""
    summary = (
        profiles.withColumn("cluster", assignment)
        .select("cluster", F.posexplode("profile").alias("n", "share"))
        .groupBy("cluster", "n")
        .agg(
            F.avg("share").alias("mean"),
            (F.count("*") * F.var_pop("share")).alias("cost"),
        )
    )
    rows = sorted(summary.collect())
    centers = {
        cluster_id: [row.mean for row in group]
        for cluster_id, group in groupby(rows, key=attrgetter("cluster"))
    }
    return centers, sum(row.cost for row in rows)


def _nearest_center(centers: Centers) -> Column:
    """Return the ID of the centre nearest to each row's profile. Identical profiles get the same ID."""

    def distance_with_id(center: Column) -> Column:
        squared_diffs = F.zip_with(
            "profile", center["value"], lambda fraction, mean: F.pow(fraction - mean, 2)
        )
        return F.struct(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x),
            center["key"].alias("number"),
        )

    center_entries = F.map_entries(
        F.from_json(F.lit(json.dumps(centers)), "map<string, array<double>>")
    )
    return F.array_min(F.transform(center_entries, distance_with_id))["number"].cast(
        "int"
    )
