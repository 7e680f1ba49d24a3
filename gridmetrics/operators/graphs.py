"""Connected components of an edge list ``(a, b)`` with 64-bit vertex IDs."""

from collections.abc import Iterator
from functools import partial
from itertools import count
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.kernels.components import propose_leaders
from gridmetrics.sources.scratch import materialize, materialize_and_measure, release

EDGES_PER_TASK = 250_000


def find_connected_components(
    edges: DataFrame, max_edges: int, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``id, leader`` for every vertex in ``edges``, where ``leader`` is the root of its component.

    ``max_edges`` is an upper bound on the number of rows in ``edges``.

    Each task merges the edges in its partition, and each vertex then picks the candidate root with the lowest
    priority value (``lot``). Priorities are pseudo-random, so each iteration removes a constant fraction of the
    vertices on average and the number of iterations is logarithmic regardless of graph topology
    (Boegeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
    """
    root_mappings = _contract_graph(edges, max_edges, edges_per_task)
    roots = next(root_mappings)
    for mapping in root_mappings:
        previous_roots = roots
        roots = materialize(map_to_component_roots(roots, "leader", mapping))
        release(previous_roots, mapping)
    return roots


def map_to_component_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each vertex ID in ``column`` with its component root, leaving unmatched IDs unchanged."""
    joined = df.join(roots.toDF(column, "_leader"), column, "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).select(*df.columns)


def _contract_graph(
    edges: DataFrame, num_edges: int, edges_per_task: int
) -> Iterator[DataFrame]:
    """Yield each iteration's vertex-to-root mapping. The next iteration runs on the edges between those roots."""
    for seed in count():
        num_tasks = max(ceil(num_edges / edges_per_task), 1)
        partitioned_edges = (
            edges.repartition(num_tasks)
            if num_tasks == 1
            else edges.repartition(num_tasks, "a", "b")
        )
        candidates = partitioned_edges.mapInArrow(
            partial(propose_leaders, seed), "id long, leader long, lot long"
        )
        if num_tasks == 1:
            # A single task processed all remaining edges, so its candidate roots are final.
            yield materialize(candidates.drop("lot"))
            return
        roots = materialize(
            candidates.groupBy("id").agg(F.min_by("leader", "lot").alias("leader"))
        )
        remaining_edges = map_to_component_roots(
            map_to_component_roots(edges, "a", roots), "b", roots
        ).filter(F.col("a") != F.col("b"))
        previous_edges = edges
        edges, num_edges = materialize_and_measure(
            remaining_edges.distinct(), F.count("*")
        )
        if seed:
            release(previous_edges)
        yield roots
