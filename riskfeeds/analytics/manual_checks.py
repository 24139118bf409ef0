"""Fuzzy-match manually entered checks to applicants.

A check may have one typo in the ID number, one typo in the phone number, a truncated name or no ID number.
Unrelated people can share a name or phone number with an applicant, or have a similar ID number. Each matching
field therefore adds to a match score, and only an exact ID number match is sufficient on its own.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfeeds.analytics import identities
from riskfeeds.operators.joins import lookup_join
from riskfeeds.operators.similarity import match_within_one_edit
from riskfeeds.providers.feeds import PerProvider
from riskfeeds.session import map_concurrently
from riskfeeds.sources.scratch import materialize

_ID_NUMBER_POINTS = 3
_MOBILE_POINTS = 2
_NAME_POINTS = 2
_MIN_MATCH_POINTS = 3
_MIN_NAME_LENGTH = 2


def match(
    checks: DataFrame, responses: PerProvider[DataFrame], max_fuzzy_length: int = 64
) -> DataFrame:
    """Return one row per check with its identity fields and the match's ``person_id``, ``points`` and ``outcome``.

    Applicants are keyed by the normalized ID numbers in the responses, with all associated names and phone numbers.
    An ID number match scores 3 points and a phone match 2, each reduced by one at edit distance 1. A full name or a
    prefix of at least two characters scores 2. An ID number more than one edit away rules out the applicant. Values
    longer than ``max_fuzzy_length`` characters are assumed not to be manual input and must match exactly.

    The outcome is ``matched`` if a single applicant has the top score and it is at least 3, ``ambiguous`` if several
    tie for such a score, and ``unknown`` otherwise. Only matched rows have a ``person_id``. Lines that are not JSON
    objects are dropped.
    """
    applicants = identities.extract_identities(responses).selectExpr(
        "number AS person_id", "name", "phone AS known_phone"
    )
    tables = (
        identities.extract_envelope_identities(checks),
        applicants.dropna(subset="person_id").distinct(),
    )
    parsed_checks, applicants = map_concurrently(
        checks.sparkSession, materialize, tables
    )
    first = F.min(F.struct(-F.col("points"), "person_id"))
    last = F.max(F.struct("points", "person_id"))
    unique_match_id = F.when(first["person_id"] == last["person_id"], last["person_id"])
    best_matches = (
        _score_candidates(parsed_checks, applicants, max_fuzzy_length)
        .where(F.col("points") >= _MIN_MATCH_POINTS)
        .groupBy("line_id")
        .agg(unique_match_id.alias("person_id"), last["points"].alias("points"))
    )
    outcome = (
        F.when(F.isnotnull("person_id"), "matched")
        .when(F.isnotnull("points"), "ambiguous")
        .otherwise("unknown")
    )
    return (
        parsed_checks.select("line_id", *identities.IDENTITY_FIELDS)
        .join(best_matches, "line_id", "left")
        .withColumn("outcome", outcome)
    )


def _score_candidates(
    checks: DataFrame, applicants: DataFrame, max_fuzzy_length: int
) -> DataFrame:
    """Return candidate matches as ``(line_id, person_id, points)``, scored once per candidate phone number."""
    id_matches = match_within_one_edit(
        checks.select("number"), applicants.select("person_id"), max_fuzzy_length
    )
    phone_matches = match_within_one_edit(
        checks.select("phone"), applicants.select("known_phone"), max_fuzzy_length
    )
    checks_with_phones = materialize(
        lookup_join(
            checks,
            phone_matches.withColumnRenamed("slips", "phone_slips"),
            "phone",
            how="left",
        )
    )
    mobile_points = _MOBILE_POINTS - F.col("phone_slips")
    applicant_prefixes = applicants.withColumn(
        "name", F.explode(_name_prefixes(F.col("name"), max_fuzzy_length))
    )

    phone_lookup = applicants.select(
        "person_id", "known_phone", F.lit(True).alias("holds")
    ).distinct()
    name_lookup = applicant_prefixes.select(
        "person_id", "name", F.lit(_NAME_POINTS).alias("name_points")
    ).distinct()
    id_candidates = lookup_join(
        lookup_join(checks_with_phones, id_matches, "number"),
        phone_lookup,
        "person_id",
        "known_phone",
        how="left",
    )
    supporting_points = F.when(F.col("holds"), mobile_points).otherwise(
        0
    ) + F.zeroifnull("name_points")
    by_id_number = lookup_join(
        id_candidates, name_lookup, "person_id", "name", how="left"
    ).select(
        "line_id",
        "person_id",
        (_ID_NUMBER_POINTS - F.col("slips") + supporting_points).alias("points"),
    )

    # The min and max person_id are enough to detect a tie, however many applicants share a name and phone number.
    name_phone_lookup = applicant_prefixes.groupBy("known_phone", "name").agg(
        F.array(F.min("person_id"), F.max("person_id")).alias("ends")
    )
    by_name_and_mobile = lookup_join(
        checks_with_phones.where(F.isnull("number")),
        name_phone_lookup,
        "known_phone",
        "name",
    )
    return by_id_number.union(
        by_name_and_mobile.select(
            "line_id", F.explode("ends"), mobile_points + _NAME_POINTS
        )
    )


def _name_prefixes(name: Column, max_fuzzy_length: int) -> Column:
    length = F.length(name)
    min_length = F.when(length > max_fuzzy_length, length).otherwise(
        F.least(length, F.lit(_MIN_NAME_LENGTH))
    )
    return F.transform(
        F.sequence(min_length, length),
        lambda prefix_length: F.left(name, prefix_length),
    )
