"""Traversal and score propagation on a graph whose nodes are connected through hubs.

Links are distinct rows ``(node, hub, side)`` with a boolean ``side``. Two different nodes are neighbours if
they are on opposite sides of a hub, such as a phone's owner and someone who lists it as a contact. A hub with *a*
and *b* nodes on its two sides implies *a·b* pairs, so the pairs of a large hub are never materialized.
"""

from itertools import count

from numpy.polynomial import Chebyshev, Polynomial
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfeeds.operators.joins import lookup_join, salted_join
from riskfeeds.operators.records import union_all
from riskfeeds.operators.selection import top_n_per_group
from riskfeeds.sources.scratch import (
    materialize,
    new_scratch_path,
    replace_materialized,
    write_and_read,
)

LARGE_POOL_THRESHOLD = 16
"""A hub is large if both sides have more nodes than this. Other hubs produce at most this many pairs per link."""

_HOPS_PER_PASS = 8
_HOPS_PER_CHECKPOINT = 4
_MAX_AGGREGATED_POOLS = 3


def find_nearest_source(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(node, hops, source)`` for the source nodes and every node reachable from one, at any distance.

    Ties go to the smallest ``source``. Runs a multi-source breadth-first search through the hubs, several hops per
    checkpoint. Visited nodes are appended to the result and their links are dropped, which prunes exhausted hubs.
    """
    result_path = new_scratch_path(links.sparkSession, "distances")
    routes = materialize(_build_message_routes(links))
    batch = materialize(
        sources.select("node", F.lit(0).alias("hops"), F.col("node").alias("source"))
    )
    distances = write_and_read(batch, result_path)
    for depth in count(0, _HOPS_PER_CHECKPOINT):
        reached = batch.where(F.col("hops") == depth)
        if reached.isEmpty():
            return distances
        if depth:
            routes = replace_materialized(
                routes,
                lookup_join(
                    routes, batch.where(F.col("hops") < depth), "node", how="left_anti"
                ),
            )
        for hops in range(depth, depth + _HOPS_PER_CHECKPOINT):
            reached = _expand_frontier(routes, reached, hops)
        batch = replace_materialized(batch, reached)
        distances = write_and_read(
            batch.where(F.col("hops") > depth), result_path, mode="append"
        )


def propagate_scores(
    links: DataFrame,
    priors: DataFrame,
    damping: float,
    tolerance: float = 1e-9,
    crowded_above: int = LARGE_POOL_THRESHOLD,
) -> DataFrame:
    """Solve ``value = (1 - damping) * prior + damping * (mean value of the neighbours)`` to within ``tolerance``.

    ``priors`` has a row ``(node, prior)`` for every node; the result adds ``neighbours`` and ``value``. A node
    without neighbours keeps its prior. ``damping`` ("pull" in the error message) must be strictly between 0 and 1.

    Each pass computes the residual and corrects the values with a Chebyshev polynomial of the neighbour mean,
    which takes about half as many hops as fixed-point iteration (Golub and Varga, "Chebyshev
    semi-iterative methods", 1961).
    """
    if not 0 < damping < 1:
        raise ValueError("pull must lie between 0 and 1")
    aggregator = NeighbourAggregator(links, crowded_above)
    degrees = aggregator.sums(priors.select("node", F.lit(1).alias("value"))).toDF(
        "node", "neighbours"
    )
    nodes = materialize(priors.select("node", "prior").join(degrees, "node"))
    damped_mean = damping * F.col("total") / F.col("neighbours")
    values = nodes.withColumn("value", F.col("prior"))
    while True:
        residual = (1 - damping) * F.col("prior") + damped_mean - F.col("value")
        with_residuals = values.join(aggregator.sums(values), "node").select(
            *values.columns, residual.alias("miss")
        )
        state = materialize(with_residuals)
        max_residual = state.agg(F.max(F.abs("miss"))).first()[0] or 0
        # The update is a contraction with factor ``damping``, so this bounds the error of every value.
        if max_residual / (1 - damping) <= tolerance:
            break
        leading_coefficient, *lower_coefficients = _inverse_coefficients(damping)
        correction = state.select(
            "node", (leading_coefficient * F.col("miss")).alias("value")
        )
        for coefficient in lower_coefficients:
            term = coefficient * F.col("miss") + damped_mean
            correction = state.join(aggregator.sums(correction), "node").select(
                "node", term.alias("value")
            )
        corrected = state.join(correction.toDF("node", "correction"), "node")
        values = replace_materialized(
            values,
            corrected.select(
                *nodes.columns, F.expr("value + correction").alias("value")
            ),
        )
    return priors.join(
        state.select("node", "neighbours", "value"), "node", "left"
    ).select(
        *priors.columns,
        F.zeroifnull("neighbours").alias("neighbours"),
        F.coalesce("value", "prior").alias("value")
    )


class NeighbourAggregator:
    """Sums values over each node's distinct neighbours, counting each once even if they share several hubs.

    A *pool* is the set of nodes on one side of a hub, and each link makes a node adjacent to the opposite pool.
    A node's few largest pools at large hubs are pre-aggregated once for all adjacent nodes, with overlaps corrected
    by inclusion-exclusion. Only the additional neighbours from its smaller pools are enumerated, so its largest
    hubs are never expanded into pairs.
    """

    def __init__(self, links: DataFrame, crowded_above: int = LARGE_POOL_THRESHOLD):
        links = materialize(_filter_two_sided_hubs(links))
        members = links.select(_pool_key(F.col("side")), F.col("node").alias("other"))
        adjacent_pools = links.select(
            "node", _pool_key(~F.col("side")), "facing", "smaller_side"
        )
        large_pools = adjacent_pools.where(F.col("smaller_side") > crowded_above)
        self.terms = self.overlaps = None
        if large_pools.isEmpty():
            self.pairs = materialize(_enumerate_neighbours(adjacent_pools, members))
            return
        aggregated_pools = materialize(
            top_n_per_group(
                large_pools, ["node"], [F.desc("facing"), "pool"], _MAX_AGGREGATED_POOLS
            )
        )
        self.terms = materialize(_inclusion_exclusion_terms(aggregated_pools))
        self.overlaps = materialize(
            _intersect_pools(self.terms.select("pools").distinct(), members)
        )

        def find_aggregated_pairs(pairs: DataFrame) -> DataFrame:
            return (
                lookup_join(
                    lookup_join(pairs, aggregated_pools, "node"),
                    members,
                    "pool",
                    "other",
                )
                .select("node", "other")
                .distinct()
            )

        enumerated_pairs = materialize(
            _enumerate_neighbours(
                materialize(
                    lookup_join(
                        adjacent_pools,
                        aggregated_pools,
                        "node",
                        "pool",
                        how="left_anti",
                    )
                ),
                members,
            )
        )
        # A node on both sides of a hub belongs to its own adjacent pool but is not its own neighbour, so subtract it.
        self_pairs = find_aggregated_pairs(
            aggregated_pools.where("place = 1").select(
                "node", F.col("node").alias("other")
            )
        )
        additional_pairs = enumerated_pairs.join(
            find_aggregated_pairs(enumerated_pairs), ["node", "other"], "left_anti"
        )
        self.pairs = materialize(
            additional_pairs.unionByName(self_pairs.withColumn("sign", F.lit(-1)))
        )

    def sums(self, values: DataFrame) -> DataFrame:
        """Sum ``(node, value)`` rows over neighbours, returning ``(node, total)`` for each node that has any."""
        values = values.select(F.col("node").alias("other"), "value")
        contributions = []
        if self.terms is not None:
            values = materialize(values)
            totals = (
                lookup_join(self.overlaps, values, "other")
                .groupBy("pools")
                .agg(F.sum("value").alias("value"))
            )
            contributions.append(lookup_join(self.terms, totals, "pools"))
        contributions.append(lookup_join(self.pairs, values, "other"))
        signed = (
            df.select("node", (F.col("sign") * F.col("value")).alias("value"))
            for df in contributions
        )
        return union_all(signed).groupBy("node").agg(F.sum("value").alias("total"))


def _build_message_routes(links: DataFrame) -> DataFrame:
    """Return ``(node, inbox, outbox)`` routes for message passing.

    A node receives on its own side of a hub and sends to the opposite side. It also has a route to itself.
    """
    node_address = F.concat(F.lit("node "), "node")
    self_route = F.struct(node_address.alias("inbox"), node_address.alias("outbox"))
    hub_route = F.struct(
        _pool_key(F.col("side")).alias("inbox"),
        _pool_key(~F.col("side")).alias("outbox"),
    )
    return (
        _filter_two_sided_hubs(links)
        .select("node", F.inline(F.array(hub_route, self_route)))
        .distinct()
    )


def _expand_frontier(routes: DataFrame, reached: DataFrame, hops: int) -> DataFrame:
    """Add the unvisited neighbours of the nodes at distance ``hops``. Reads ``reached`` once, so calls can be chained."""
    is_self_route = F.col("inbox") == F.col("outbox")
    message = F.struct(
        F.when(is_self_route, F.col("hops")).otherwise(hops + 1).alias("hops"), "source"
    )
    active_routes = lookup_join(routes, reached, "node").where(
        is_self_route | (F.col("hops") == hops)
    )
    messages = active_routes.groupBy(F.col("outbox").alias("inbox")).agg(
        F.min(message).alias("offer")
    )
    return (
        lookup_join(routes, messages, "inbox")
        .groupBy("node")
        .agg(F.min("offer").alias("best"))
        .select("node", "best.*")
    )


def _inverse_coefficients(radius: float) -> list[float]:
    """Return the coefficients of ``p`` minimizing ``max |1 - (1 - x) p(x)|`` on ``|x| <= radius``, highest power first."""
    error = Chebyshev.basis(_HOPS_PER_PASS + 1, domain=[-radius, radius]).convert(
        kind=Polynomial
    )
    return ((1 - error / error(1)) // Polynomial([1, -1])).coef[::-1].tolist()


def _filter_two_sided_hubs(links: DataFrame) -> DataFrame:
    """Keep links whose hub has nodes on both sides, adding ``smaller_side`` and ``facing`` (opposite side) counts."""
    sizes = links.groupBy("hub").agg(
        F.count_if("side").alias("here"), F.count_if(~F.col("side")).alias("there")
    )
    return lookup_join(links, sizes.where("here > 0 AND there > 0"), "hub").selectExpr(
        *links.columns,
        "least(here, there) AS smaller_side",
        "if(side, there, here) AS facing"
    )


def _pool_key(side: Column) -> Column:
    return F.concat(side.cast("int").cast("string"), "hub").alias("pool")


def _enumerate_neighbours(adjacent_pools: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``(node, other, sign)`` for each member of a node's adjacent pools, excluding the node itself."""
    pairs = salted_join([adjacent_pools.select("node", "pool"), members], "pool").where(
        F.col("node") != F.col("other")
    )
    return pairs.select("node", "other").distinct().withColumn("sign", F.lit(1))


def _inclusion_exclusion_terms(aggregated_pools: DataFrame) -> DataFrame:
    """Return ``(node, pools, sign)`` for each non-empty subset of a node's aggregated pools, smallest pool last."""
    sorted_pools = aggregated_pools.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("place", "pool")))["pool"].alias("own")
    )
    return sorted_pools.withColumn(
        "subset", F.expr("explode(sequence(1, shiftleft(1, size(own)) - 1))")
    ).selectExpr(
        "node",
        "filter(own, (pool, place) -> getbit(subset, place) = 1) AS pools",
        "if(bit_count(subset) % 2 = 1, 1, -1) AS sign",
    )


def _intersect_pools(subsets: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``(pools, other)`` for the nodes in each subset's intersection. Only the smallest pool is expanded."""
    smallest_pools = materialize(subsets.withColumn("pool", F.element_at("pools", -1)))
    candidates = salted_join([smallest_pools, members], "pool").select(
        "pools", "other", F.explode("pools").alias("pool")
    )
    match_counts = (
        lookup_join(candidates, members, "pool", "other")
        .groupBy("pools", "other")
        .count()
    )
    return match_counts.where(F.col("count") == F.size("pools")).drop("count")
