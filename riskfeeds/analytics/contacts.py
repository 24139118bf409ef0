"""Graph analytics on applicants and phone numbers, used to detect coordinated applications.

An applicant *owns* the ``mobile`` in their responses and *names* the related phones in their TZ reports as contacts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeeds.analytics.applicants import get_listed_applicants
from riskfeeds.functions.values import null_if_empty, is_non_empty
from riskfeeds.operators import graph, hub_network, records
from riskfeeds.operators.joins import lookup_join
from riskfeeds.operators.similarity import find_similar_sets
from riskfeeds.operators.timeline import (
    chunk_hot_keys,
    add_running_aggregates,
    running_max,
)
from riskfeeds.providers import tz
from riskfeeds.providers.feeds import PerProvider
from riskfeeds.session import map_concurrently
from riskfeeds.sources.scratch import materialize

_RELATED_PHONES = "data.relationPhone_infos.phone_number"
_NUM_MINHASHES = 4


def find_shared_phones(responses: PerProvider[DataFrame]) -> DataFrame:
    """Return phones linked to two or more applicants, with counts of those who own them or name them as contacts."""
    return (
        _extract_all_phone_mentions(responses)
        .dropna(subset="phone")
        .groupBy("phone", "idCard")
        .agg(
            F.bool_or("owns").alias("owns"),
            F.bool_or(~F.col("owns")).alias("names"),
            F.min("landed_at").alias("at"),
        )
        .groupBy("phone")
        .agg(
            F.count_if("owns").alias("owners"),
            F.count_if("names").alias("named_by"),
            F.count("*").alias("applicants"),
            F.min("at").alias("first_seen"),
        )
        .where(F.col("applicants") > 1)
    )


def detect_rings(responses: PerProvider[DataFrame]) -> DataFrame:
    """Assign each applicant to a ring: a connected component of the phone graph, keyed by its minimum ``idCard``."""
    links = materialize(
        _extract_all_phone_mentions(responses).select("idCard", "phone").distinct()
    )
    # Link each applicant to the phone's minimum idCard, which needs one edge per applicant instead of one per pair.
    min_ids = (
        links.dropna(subset="phone")
        .groupBy("phone")
        .agg(F.min("idCard").alias("other"))
    )
    edges = materialize(
        lookup_join(links, min_ids, "phone", how="left").select(
            F.col("idCard").alias("node"), "other"
        )
    )
    nodes = edges.groupBy("node").agg(
        F.count_if(F.col("node") == F.col("other")).alias("first_held")
    )
    members = _assign_group_labels(nodes, graph.connected_components(edges))
    totals = members.groupBy("leader").agg(
        F.min("idCard").alias("ring_id"),
        F.count("*").alias("ring_size"),
        F.sum("first_held").alias("ring_phones"),
    )
    return lookup_join(members, totals, "leader").select(
        "idCard", "ring_id", "ring_size", "ring_phones"
    )


def detect_communities(
    responses: PerProvider[DataFrame],
    max_size: int = 30,
    strong_edge_threshold: float = 0.2,
) -> DataFrame:
    """Assign each applicant to a community: a closely connected group of at most ``max_size`` applicants.

    A phone shared by *n* applicants contributes an edge weight of ``1 / log2(n)``, summed over the phones that two
    applicants share. No edge is dropped, but those below ``strong_edge_threshold``, such as a service number alone,
    are processed last and only fill the remaining capacity. A community's ID is its minimum ``idCard``.
    """
    links = materialize(
        _extract_all_phone_mentions(responses)
        .select(F.col("idCard").alias("node"), "phone")
        .distinct()
    )
    phone_weights = (
        links.dropna(subset="phone")
        .groupBy("phone")
        .count()
        .where(F.col("count") > 1)
        .select("phone", (1 / F.log2("count")).alias("weight"))
    )
    shared_links = materialize(lookup_join(links, phone_weights, "phone"))
    # Chain each phone's applicants to get one edge per applicant. Chains are sorted by a MinHash signature of each
    # applicant's phones, so applicants with the same phones are adjacent in every chain and their edge weights add up.
    signature = F.array(
        *(F.min(F.xxhash64("phone", F.lit(seed))) for seed in range(_NUM_MINHASHES))
    )
    node_signatures = shared_links.groupBy("node").agg(
        signature.alias("signature"), F.bit_xor(F.xxhash64("phone")).alias("phones")
    )
    order_by = ["signature", "phones", "node"]
    chunked_links = chunk_hot_keys(
        materialize(lookup_join(shared_links, node_signatures, "node")),
        "phone",
        order_by,
    )
    edges = (
        add_running_aggregates(
            chunked_links,
            ["phone"],
            order_by,
            previous=running_max(F.struct(*order_by)),
        )
        .where(F.col("previous").isNotNull())
        .groupBy("node", F.col("previous.node").alias("other"))
        .agg(F.sum("weight").alias("weight"))
    )
    members = _assign_group_labels(
        links.select("node").distinct(),
        graph.find_capped_communities(edges, max_size, strong_edge_threshold),
    )
    totals = members.groupBy("leader").agg(
        F.min("idCard").alias("community_id"), F.count("*").alias("community_size")
    )
    return lookup_join(members, totals, "leader").select(
        "idCard", "community_id", "community_size"
    )


def find_dense_core(
    tz_lines: DataFrame, min_phones: int = 3, min_applicants: int = 3
) -> DataFrame:
    """Return the applicants in the bipartite core of the applicant-phone graph.

    Within the core, each applicant names at least ``min_phones`` phones and each phone is named by at least
    ``min_applicants`` applicants.
    """
    related_phones = materialize(_get_related_phones(tz_lines))
    core = graph.dense_core(
        related_phones, {"phone": min_applicants, "idCard": min_phones}
    )
    core_degrees = core.groupBy("idCard").agg(F.count("*").alias("core_phones"))
    return (
        related_phones.groupBy("idCard")
        .agg(F.count("*").alias("phones"))
        .join(core_degrees, "idCard")
    )


def find_similar_contact_lists(
    tz_lines: DataFrame, min_jaccard: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Return all applicant pairs whose related phones meet the Jaccard similarity and overlap thresholds."""
    pairs = find_similar_sets(
        _get_related_phones(tz_lines).toDF("holder", "item"), min_jaccard, min_shared
    )
    return pairs.toDF("id_a", "id_b", "shared_phones", "jaccard")


def compute_special_list_distance(
    tz_lines: DataFrame, br_lines: DataFrame, special_lines: DataFrame
) -> DataFrame:
    """Return each applicant's hop count to the nearest listed applicant, omitting those with no path to one.

    Two applicants are adjacent if a TZ report of one names the mobile in a TZ report of the other.
    """
    links, listed = _materialize_contacts_and_listed(tz_lines, br_lines, special_lines)
    return hub_network.find_nearest_source(links.dropna(subset="hub"), listed).toDF(
        "idCard", "hops", "nearest_listed"
    )


def compute_contact_risk(
    tz_lines: DataFrame,
    br_lines: DataFrame,
    special_lines: DataFrame,
    base_risk: float = 0.05,
    damping: float = 0.5,
) -> DataFrame:
    """Score each TZ applicant by risk propagation, blending their prior with the mean risk of their contacts.

    The prior is 1 for a listed applicant and ``base_risk`` for everyone else.
    """
    links, listed = _materialize_contacts_and_listed(tz_lines, br_lines, special_lines)
    nodes = (
        links.select("node")
        .distinct()
        .join(listed.withColumn("listed", F.lit(True)), "node", "left")
    )
    priors = nodes.fillna(False).withColumn(
        "prior", F.when(F.col("listed"), 1.0).otherwise(base_risk)
    )
    scores = hub_network.propagate_scores(
        links.dropna(subset="hub"), materialize(priors), damping
    )
    risk = F.least(F.greatest("value", F.lit(base_risk)), F.lit(1.0))
    return scores.select(
        F.col("node").alias("idCard"), "listed", "neighbours", risk.alias("risk")
    )


def _extract_tz_phone_mentions(tz_lines: DataFrame) -> DataFrame:
    """Return ``(idCard, phone, owns, landed_at)`` rows. Missing phones are kept as null so every applicant has a row."""
    phones = F.expr(f"concat(array(mobile), coalesce({_RELATED_PHONES}, array()))")
    return (
        tz.decode(tz_lines, "idCard", "mobile", _RELATED_PHONES)
        .where(is_non_empty("idCard"))
        .select("idCard", "landed_at", F.posexplode(phones).alias("place", "phone"))
        .select(
            "idCard",
            null_if_empty("phone").alias("phone"),
            (F.col("place") == 0).alias("owns"),
            "landed_at",
        )
    )


def _extract_all_phone_mentions(responses: PerProvider[DataFrame]) -> DataFrame:
    owned_phones = (
        records.extract_keys(lines, ["idCard", "mobile"])
        .where(is_non_empty("idCard"))
        .select(
            "idCard",
            null_if_empty("mobile").alias("phone"),
            F.lit(True).alias("owns"),
            "landed_at",
        )
        for lines in (responses.ja, responses.br)
    )
    return records.union_all([*owned_phones, _extract_tz_phone_mentions(responses.tz)])


def _get_related_phones(tz_lines: DataFrame) -> DataFrame:
    return (
        _extract_tz_phone_mentions(tz_lines)
        .where(~F.col("owns"))
        .select("idCard", "phone")
        .dropna()
        .distinct()
    )


def _materialize_contacts_and_listed(
    tz_lines: DataFrame, br_lines: DataFrame, special_lines: DataFrame
) -> list[DataFrame]:
    links = (
        _extract_tz_phone_mentions(tz_lines)
        .drop("landed_at")
        .toDF("node", "hub", "side")
        .distinct()
    )
    listed = get_listed_applicants(br_lines, special_lines).toDF("node")
    return map_concurrently(tz_lines.sparkSession, materialize, [links, listed])


def _assign_group_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each node as ``idCard`` with its group label in ``leader``. Isolated nodes form singleton groups."""
    members = nodes.join(labels, "node", "left").withColumn(
        "leader", F.coalesce("leader", "node")
    )
    return materialize(members.withColumnRenamed("node", "idCard"))
