"""Entity resolution: link responses that refer to the same person.

Wrongly merging two borrowers is worse than missing a match, so the rules favor precision. Different ID numbers
are merged only if they differ by a single typo and share a name and mobile. A response without an ID number
is linked only through a match key that identifies exactly one person.
"""

from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfeeds.functions.values import ascii_upper, null_if_empty
from riskfeeds.operators import graph, records
from riskfeeds.operators.joins import lookup_join
from riskfeeds.providers import tz
from riskfeeds.providers.feeds import PerProvider
from riskfeeds.sources.scratch import materialize

# Match keys for resolving responses without an ID number, in priority order.
_MATCH_KEYS = {
    "swift_number": ("swift_number",),
    "name_and_mobile": ("name", "phone"),
    "mobile": ("phone",),
}
IDENTITY_FIELDS = ("idCard", "realName", "mobile")
_FULL_WIDTH_OFFSET = 0xFEE0
_COUNTRY_CODE_PATTERN = r"\A(?:00)?86(?=[0-9]{11}\z)"


def resolve(responses: PerProvider[DataFrame]) -> DataFrame:
    """Return one row per response with its identity fields, resolved ``person_id`` and ``matched_by`` rule.

    ``person_id`` is the person's most frequent normalized ID number. ``matched_by`` is one of:

    - ``id``: the response's ID number matches exactly;
    - ``tidied_id``: it matches after normalizing spacing, case and width, or appears only inside the TZ report;
    - ``similar_id``: it is a mistyped variant;
    - ``swift_number``, ``name_and_mobile`` or ``mobile``: there is no ID number, and this match key resolved it;
    - ``no_id``: no person with an ID number matches, and ``person_id`` is a hash of the name and mobile;
    - null, as is ``person_id``: the response has too little information to be resolved.
    """
    mentions = materialize(extract_identities(responses))
    mentions_with_id = mentions.where(F.col("number").isNotNull())
    match_rule = (
        F.when(F.col("person_id") != F.col("number"), "similar_id")
        .when(F.col("idCard") == F.col("number"), "id")
        .otherwise("tidied_id")
    )
    resolved_by_id = (
        lookup_join(
            mentions_with_id,
            _resolve_mistyped_id_numbers(mentions_with_id),
            "number",
            how="left",
        )
        .withColumn("person_id", F.coalesce("person_id", "number"))
        .withColumn("matched_by", match_rule)
    )
    resolved_by_key = _resolve_by_match_keys(
        mentions.where(F.col("number").isNull()), resolved_by_id
    )
    return records.union_all([resolved_by_id, resolved_by_key]).select(
        "feed", "line_id", *IDENTITY_FIELDS, "person_id", "matched_by"
    )


def extract_identities(responses: PerProvider[DataFrame]) -> DataFrame:
    """Extract each response's identity fields, both raw and normalized as ``number``, ``name`` and ``phone``."""
    nested_paths = [
        f"data.basic_info.{key}" for key in ("idcard", "name", "phone_number")
    ]
    raw_identities = PerProvider(
        records.extract_keys(responses.ja, IDENTITY_FIELDS),
        tz.decode(responses.tz, *IDENTITY_FIELDS, *nested_paths),
        records.extract_keys(responses.br, (*IDENTITY_FIELDS, "swift_number")),
    )
    report_identity = _normalize_identity(*nested_paths)
    normalized_cols = (
        F.coalesce(value, report_identity[name]).alias(name)
        for name, value in _normalize_identity(*IDENTITY_FIELDS).items()
    )
    swift_number = null_if_empty("swift_number").alias("swift_number")
    return records.union_labelled("feed", raw_identities.by_feed()).select(
        "feed", "line_id", *IDENTITY_FIELDS, *normalized_cols, swift_number
    )


def extract_envelope_identities(lines: DataFrame) -> DataFrame:
    """Extract each envelope's top-level identity fields, both raw and normalized as in :func:`extract_identities`."""
    return (
        records.extract_keys(lines, IDENTITY_FIELDS)
        .select("line_id", *IDENTITY_FIELDS)
        .withColumns(_normalize_identity(*IDENTITY_FIELDS))
    )


def _normalize_identity(
    id_col: str, name_col: str, phone_col: str
) -> dict[str, Column]:
    return {
        "number": _normalize_id_number(id_col),
        "name": _normalize_name(name_col),
        "phone": _normalize_phone(phone_col),
    }


def _normalize_text(column: str) -> Column:
    """Convert full-width letters and digits to ASCII, then uppercase the ASCII letters."""
    half_width = digits + ascii_uppercase + ascii_uppercase.lower()
    full_width = "".join(
        chr(ord(character) + _FULL_WIDTH_OFFSET) for character in half_width
    )
    return ascii_upper(F.translate(column, full_width, half_width))


def _normalize_id_number(column: str) -> Column:
    return null_if_empty(F.regexp_replace(_normalize_text(column), r"(?U)[\s\-]", ""))


def _normalize_name(column: str) -> Column:
    return null_if_empty(
        F.regexp_replace(_normalize_text(column), r"[^\p{L}\p{N}]", "")
    )


def _normalize_phone(column: str) -> Column:
    return null_if_empty(
        F.regexp_replace(
            F.regexp_replace(_normalize_text(column), "[^0-9]", ""),
            _COUNTRY_CODE_PATTERN,
            "",
        )
    )


def _resolve_mistyped_id_numbers(mentions_with_id: DataFrame) -> DataFrame:
    """Return ``(number, person_id)`` for ID numbers that have a near duplicate with the same name and mobile.

    Two numbers match if deleting at most one character from each makes them equal, which covers a substitution,
    deletion, insertion or transposition. Joining on these deletion variants avoids pairwise comparison.
    """
    identities = (
        mentions_with_id.dropna(subset=["name", "phone"])
        .select("name", "phone", "number")
        .distinct()
    )
    multi_id_groups = (
        identities.groupBy("name", "phone").count().where(F.col("count") > 1)
    )
    deletion_variants = F.expr(
        "transform(sequence(1, length(number) + 1), gap -> overlay(number, '', gap, 1))"
    )
    variants = materialize(
        lookup_join(
            identities, multi_id_groups, "name", "phone", how="left_semi"
        ).withColumn("form", F.explode(deletion_variants))
    )
    join_keys = ["name", "phone", "form"]
    min_ids = variants.groupBy(*join_keys).agg(F.min("number").alias("other"))
    edges = lookup_join(variants, min_ids, *join_keys).select(
        F.col("number").alias("node"), "other"
    )
    components = graph.connected_components(edges).withColumnRenamed("node", "number")
    id_counts = components.join(mentions_with_id.groupBy("number").count(), "number")
    canonical_ids = id_counts.groupBy("leader").agg(
        F.min(F.struct(-F.col("count"), "number"))["number"].alias("person_id")
    )
    return materialize(
        lookup_join(components, canonical_ids, "leader").select("number", "person_id")
    )


def _resolve_by_match_keys(
    mentions_without_id: DataFrame, resolved_by_id: DataFrame
) -> DataFrame:
    unambiguous_keys = (
        _explode_match_keys(resolved_by_id)
        .groupBy("matched_by", "clue")
        .agg(
            F.min("person_id").alias("person_id"),
            F.max("person_id").alias("last_person"),
        )
        .where(F.col("person_id") == F.col("last_person"))
    )
    best_matches = (
        lookup_join(
            _explode_match_keys(mentions_without_id),
            unambiguous_keys,
            "matched_by",
            "clue",
        )
        .groupBy("feed", "line_id")
        .agg(F.min(F.struct("rank", "person_id", "matched_by")).alias("best"))
    )
    surrogate_id = F.concat(
        F.lit("anon-"),
        F.substring(F.sha2(F.concat("name", F.lit("/"), "phone"), 256), 1, 24),
    )
    return mentions_without_id.join(
        best_matches, ["feed", "line_id"], "left"
    ).withColumns(
        {
            "person_id": F.coalesce("best.person_id", surrogate_id),
            "matched_by": F.coalesce(
                "best.matched_by", F.when(surrogate_id.isNotNull(), "no_id")
            ),
        }
    )


def _explode_match_keys(mentions: DataFrame) -> DataFrame:
    """Return one row per mention and non-null match key."""
    key_exprs = {
        name: " || '/' || ".join(columns) for name, columns in _MATCH_KEYS.items()
    }
    stack_args = ", ".join(
        f"{rank}, '{name}', {key_expr}"
        for rank, (name, key_expr) in enumerate(key_exprs.items())
    )
    stack_expr = f"stack({len(_MATCH_KEYS)}, {stack_args}) AS (rank, matched_by, clue)"
    return mentions.drop("matched_by").selectExpr("*", stack_expr).dropna(subset="clue")
