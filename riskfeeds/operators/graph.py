"""Graph clustering algorithms. Edges are rows ``(node, other)``.

Each iteration uses only aggregations and lookup joins on materialized tables, so high-degree nodes are
pre-aggregated map-side or split by adaptive query execution (AQE).
"""

from collections.abc import Mapping
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfeeds.operators.joins import lookup_join
from riskfeeds.operators.records import union_all
from riskfeeds.operators.selection import top_n_per_group
from riskfeeds.sources.scratch import materialize, replace_materialized

_PRUNE_STEPS_PER_CHECKPOINT = 8


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse, preserving any other columns."""
    forward = F.struct("node", "other")
    reverse = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(
        F.inline(F.array(forward, reverse)), *edges.drop("node", "other").columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, leader)`` for each node with an edge to another node. ``leader`` identifies the component.

    Each iteration assigns every node to the node with the lowest hash within two hops, then contracts the graph to
    those leaders (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
    The number of iterations is logarithmic even for a path graph.
    """
    edges = materialize(add_reverse_edges(edges.where(_is_not_self_loop())).distinct())
    leader_mappings = []
    while not edges.isEmpty():
        min_rank = F.least(
            _hash_rank("node", len(leader_mappings)),
            _hash_rank("other", len(leader_mappings)),
        )
        one_hop = edges.groupBy(F.col("node").alias("via")).agg(
            F.min(min_rank).alias("lowest")
        )
        two_hops = lookup_join(edges.withColumnRenamed("other", "via"), one_hop, "via")
        leader_mappings.append(
            materialize(
                two_hops.groupBy("node").agg(F.min("lowest")["id"].alias("leader"))
            )
        )
        edges = replace_materialized(
            edges, _contract_edges(edges, leader_mappings[-1]).distinct()
        )
    return (
        _resolve_final_leaders(leader_mappings)
        if leader_mappings
        else edges.withColumnRenamed("other", "leader")
    )


def find_capped_communities(
    edges: DataFrame, max_size: int, strong_edge_threshold: float = 0
) -> DataFrame:
    """Return ``(node, leader)`` for connected communities of at most ``max_size`` nodes. Edges need a ``weight``.

    Communities merge greedily, heaviest edges first. In each iteration, two communities that are each other's
    heaviest neighbour merge, and those whose heaviest edge leads to either one join them up to the size cap. This
    repeats until no adjacent communities can merge, so a component within the cap is never split. Edges lighter than
    ``strong_edge_threshold`` are deferred until no strong edge remains, so they cannot use up capacity first.
    """
    sized_edges = add_reverse_edges(edges.where(_is_not_self_loop())).withColumns(
        {"size": F.lit(1), "other_size": F.lit(1)}
    )
    mergeable_edges = materialize(_aggregate_mergeable_edges(sized_edges, max_size))
    leader_mappings = []
    while (
        max_weight := mergeable_edges.agg(F.max("weight").cast("double")).first()[0]
    ) is not None:
        assignments = materialize(
            _merge_heaviest_edges(
                mergeable_edges,
                max_size,
                strong_edge_threshold if max_weight >= strong_edge_threshold else 0,
            )
        )
        leader_mappings.append(assignments.select("node", "leader"))
        contracted = _contract_edges(
            mergeable_edges.drop("size", "other_size"),
            assignments,
            carried={"size": "other_size"},
        )
        mergeable_edges = replace_materialized(
            mergeable_edges, _aggregate_mergeable_edges(contracted, max_size)
        )
    return (
        _resolve_final_leaders(leader_mappings)
        if leader_mappings
        else mergeable_edges.select("node", F.col("other").alias("leader"))
    )


def dense_core(links: DataFrame, min_degrees: Mapping[str, int]) -> DataFrame:
    """Return the largest subset of ``links`` in which every value meets its column's minimum degree.

    ``links`` should be materialized. Low-degree values are pruned one column at a time, as in k-core decomposition.
    The pruned sets soon become small enough that the links are not shuffled. Each step materializes only the pruned
    values; the links are checkpointed after the large initial pass and only periodically after that.
    """
    # Use a view so that replace_materialized does not release the caller's table.
    remaining = checkpoint = links.select("*")
    pruned_values: dict[str, list[DataFrame]] = {}
    converged_cols: set[str] = set()
    for step, (column, min_degree) in enumerate(
        cycle(min_degrees.items()), 1 - len(min_degrees)
    ):
        if column in converged_cols:
            break
        low_degree = materialize(
            remaining.groupBy(column).count().where(F.col("count") < min_degree)
        )
        if not low_degree.isEmpty():
            converged_cols.clear()
            pruned_values.setdefault(column, []).append(low_degree)
            remaining = checkpoint
            for name, values in pruned_values.items():
                remaining = lookup_join(
                    remaining, union_all(values), name, how="left_anti"
                )
            if step % _PRUNE_STEPS_PER_CHECKPOINT == 0:
                remaining = checkpoint = replace_materialized(checkpoint, remaining)
                pruned_values.clear()
        converged_cols.add(column)
    return remaining


def _is_not_self_loop() -> Column:
    return F.col("node") != F.col("other")


def _hash_rank(node_col: str, iteration: int) -> Column:
    return F.expr(
        f"struct(xxhash64({node_col}, {iteration}) AS rank, {node_col} AS id)"
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, carried: Mapping[str, str] | None = None
) -> DataFrame:
    """Map both endpoints to their leaders and drop self-loops. ``carried`` renames leader columns for ``other``."""
    other_leaders = leaders.withColumnsRenamed(
        {"node": "other", "leader": "other_leader", **(carried or {})}
    )
    relabelled = lookup_join(
        lookup_join(edges, leaders, "node"), other_leaders, "other"
    ).drop("node", "other")
    return relabelled.withColumnsRenamed(
        {"leader": "node", "other_leader": "other"}
    ).where(_is_not_self_loop())


def _resolve_final_leaders(leader_mappings: list[DataFrame]) -> DataFrame:
    """Resolve each original node's final leader. Later mappings are smaller, so they are joined first."""
    resolved = leader_mappings[-1]
    for mapping in reversed(leader_mappings[:-1]):
        final_leaders = resolved.select(
            F.col("node").alias("leader"), F.col("leader").alias("final")
        )
        resolved = lookup_join(mapping, final_leaders, "leader", how="left").select(
            "node", F.coalesce("final", "leader").alias("leader")
        )
    return resolved


def _aggregate_mergeable_edges(edges: DataFrame, max_size: int) -> DataFrame:
    # Sum as decimals so both directions of an edge get exactly the same weight, regardless of row order.
    return (
        edges.where(F.col("size") + F.col("other_size") <= max_size)
        .groupBy("node", "other", "size", "other_size")
        .agg(F.sum(F.col("weight").cast("decimal(18,6)")).alias("weight"))
    )


def _merge_heaviest_edges(
    edges: DataFrame, max_size: int, min_weight: float
) -> DataFrame:
    """Run one merge iteration and return ``(node, leader, size)``. An unmerged community is its own leader."""
    endpoints = F.struct(
        F.least("node", "other").alias("low"), F.greatest("node", "other").alias("high")
    )
    # The rank is symmetric, so both endpoints of the top-ranked edge select it and every iteration makes progress.
    rank = F.struct(
        "weight",
        (-F.col("size") - F.col("other_size")).alias("room"),
        F.xxhash64(endpoints).alias("lot"),
    )
    best_edge = F.max(
        F.struct(rank.alias("rank"), endpoints.alias("ends"), "other")
    ).alias("best")
    selected_edges = materialize(
        edges.groupBy("node", "size").agg(best_edge).select("node", "size", "best.*")
    )
    eligible_edges = selected_edges.where(
        F.col("rank.weight").cast("double") >= min_weight
    )
    mutual_matches = (
        eligible_edges.groupBy("ends")
        .count()
        .where(F.col("count") == 2)
        .select(
            F.explode(F.array("ends.low", "ends.high")).alias("other"),
            F.col("ends.low").alias("leader"),
        )
    )
    candidates = top_n_per_group(
        lookup_join(eligible_edges, mutual_matches, "other"),
        ["leader"],
        [F.desc("rank"), F.desc("ends")],
        max_size,
    )
    accepted = (
        candidates.withColumn(
            "filled", F.sum("size").over(Window.partitionBy("leader").orderBy("place"))
        )
        .where(F.col("filled") <= max_size)
        .select(
            "node",
            "leader",
            F.max("filled").over(Window.partitionBy("leader")).alias("merged_size"),
        )
    )
    return selected_edges.join(accepted, "node", "left").select(
        "node",
        F.coalesce("leader", "node").alias("leader"),
        F.coalesce("merged_size", "size").alias("size"),
    )
