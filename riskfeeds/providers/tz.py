"""Provider TZ: a credit report with two scores, look-back slices per phone, and related phones.

A *slice*, such as ``eveSums`` m1, is the last element with a matching ``slice_name`` in the named array of the
applicant's first phone.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from riskfeeds.functions.json_text import json_int
from riskfeeds.functions.values import default_if_absent, last_matching, list_length
from riskfeeds.operators import records, validation
from riskfeeds.schemas import (
    TZ_BASIC_INFO,
    TZ_ENVELOPE,
    TZ_RESPONSE,
    prune_schema,
    struct_type,
)

SCORES = ("score_s", "score_l")
_PERSON_COLUMNS = (
    "name",
    "idcard_location",
    "idcard",
    "phone_number_location",
    "phone_number",
    "operator_type",
)
PROFILE_COLUMNS = SCORES + _PERSON_COLUMNS

_CREDIT = "data.mb_infos.credit_info"
_SLICE_LISTS = ("eveSums", "platform_Infos", "refInfos")


class SliceMetric(NamedTuple):
    """A reference to one metric in a slice. Its methods take the name of the parsed payload column."""

    list_name: str
    slice_name: str
    metric: str

    @property
    def paths(self) -> tuple[str, str]:
        """The schema paths required to read the metric."""
        return (
            f"{_CREDIT}.{self.list_name}.slice_name",
            f"{_CREDIT}.{self.list_name}.{self.metric}",
        )

    def value(self, payload_col: str = "data") -> Column:
        """Return the metric value, or null if the slice or the metric is missing."""
        return self._slice(payload_col)[self.metric]

    def text(self, payload_col: str = "data") -> Column:
        """Format the metric for the report: ``""`` if the slice is missing, null if only the metric is."""
        return default_if_absent(
            self.value(payload_col), self._slice(payload_col).isNotNull()
        ).alias(self.metric)

    def lacking(self, payload_col: str = "data") -> Column:
        """Check whether the metric is null in any element with this slice name, including superseded duplicates."""
        return F.exists(
            _first_credit_info(payload_col)[self.list_name],
            lambda element: (element["slice_name"] == self.slice_name)
            & element[self.metric].isNull(),
        )

    def _slice(self, payload_col: str) -> Column:
        return last_matching(
            _first_credit_info(payload_col)[self.list_name],
            "slice_name",
            self.slice_name,
        )


LOANS_IN_MONTH = SliceMetric("eveSums", "m1", "loan_offer_sum")
VERIFICATIONS_IN_HALF_YEAR = SliceMetric("platform_Infos", "m6", "verif_count")
REPAYMENT_LEVEL_IN_MONTH = SliceMetric("refInfos", "m1", "ave_repay_amount_level")
APPLICATIONS_IN_QUARTER = SliceMetric("eveSums", "m3", "apply_request_sum")
OVERDUES_IN_YEAR = SliceMetric("eveSums", "m12", "overdue_sum")
REPORT_METRICS = (LOANS_IN_MONTH, VERIFICATIONS_IN_HALF_YEAR, REPAYMENT_LEVEL_IN_MONTH)


def get_metric_paths(*metrics: SliceMetric) -> tuple[str, ...]:
    """Return the schema paths required to read the given metrics."""
    return tuple(path for metric in metrics for path in metric.paths)


def decode(lines: DataFrame, *paths: str, enveloped: bool = True) -> DataFrame:
    """Parse each JSON object line into typed, nested columns, pruned to ``paths`` if any are given."""
    return records.unpack(_parse(lines, paths, enveloped))


def check_features(lines: DataFrame, *further: SliceMetric) -> DataFrame:
    """Validate each response and extract the TZ report features, plus any ``further`` metrics (not validated)."""
    payload_col = "record.data"
    return validation.check(
        _parse(lines, ("idCard", *get_metric_paths(*REPORT_METRICS, *further))),
        [
            "record.idCard",
            *(metric.text(payload_col) for metric in REPORT_METRICS),
            *(metric.value(payload_col).alias(metric.metric) for metric in further),
        ],
        no_credit_info=_first_credit_info(payload_col).isNull(),
        bad_slice=LOANS_IN_MONTH.lacking(payload_col)
        | VERIFICATIONS_IN_HALF_YEAR.lacking(payload_col),
    )


def check_profile(lines: DataFrame, enveloped: bool = False) -> DataFrame:
    """Validate each payload and extract its scores and personal details. A score must be null or a JSON integer."""
    # Parse scores as variants to distinguish a missing score from a non-integer one.
    payload_schema = struct_type(
        basic_info=struct_type(*TZ_BASIC_INFO), **dict.fromkeys(SCORES, VariantType())
    )
    score_paths = [f"record.data.{score}" for score in SCORES]
    invalid_score_s, invalid_score_l = (
        F.col(path).try_cast("string").isNotNull() & json_int(path).isNull()
        for path in score_paths
    )
    return validation.check(
        records.parse_response(lines, struct_type(data=payload_schema), enveloped),
        [
            *(json_int(path).alias(name) for name, path in zip(SCORES, score_paths)),
            *(f"record.data.basic_info.{name}" for name in _PERSON_COLUMNS),
        ],
        no_basic_info=F.col("record.data.basic_info").isNull(),
        bad_score=invalid_score_s | invalid_score_l,
    )


def summary(lines: DataFrame, enveloped: bool = True) -> DataFrame:
    """Flatten each record into one row with its envelope, report header, scores, personal details and phone counts."""
    payload_paths = (*SCORES, "version", "report_info", "basic_info")
    phone_paths = ("mb_infos.phone_number", "relationPhone_infos.phone_number")
    paths = (*TZ_ENVELOPE, *(f"data.{path}" for path in payload_paths + phone_paths))
    return decode(lines, *paths, enveloped=enveloped).select(
        "line_id",
        *TZ_ENVELOPE,
        "data.score_s",
        "data.score_l",
        "data.version",
        F.col("data.report_info.time").alias("report_time"),
        "data.report_info.report_no",
        *(
            F.col(f"data.basic_info.{name}").alias(f"basic_{name}")
            for name in TZ_BASIC_INFO
        ),
        list_length("data.mb_infos").alias("phones"),
        list_length("data.relationPhone_infos").alias("related_phones"),
    )


def unpivot_scores(lines: DataFrame, *paths: str) -> DataFrame:
    """Unpivot each response's integer scores into ``score`` and ``value`` columns, keeping any extra ``paths``."""
    stack_args = ", ".join(f"'{score}', data.{score}" for score in SCORES)
    parsed_df = decode(lines, *(f"data.{score}" for score in SCORES), *paths)
    return parsed_df.selectExpr("*", f"stack(2, {stack_args}) AS (score, value)").where(
        F.col("value").isNotNull()
    )


def explode_slices(lines: DataFrame) -> DataFrame:
    """Explode each phone into one row per event, platform and level slice."""
    id_cols = ["line_id", "idCard", "phone_pos"]
    phones_df = _explode_own_phones(
        lines, *(f"{_CREDIT}.{name}" for name in _SLICE_LISTS)
    )
    return records.explode_arrays(
        phones_df.select(*id_cols, "phone.credit_info.*"), id_cols, _SLICE_LISTS
    )


def explode_sections(lines: DataFrame) -> DataFrame:
    """Explode each phone into one row per section, with that section's counts and levels."""
    id_cols = ["line_id", "idCard", "phone_pos"]
    return (
        _explode_own_phones(lines, "data.mb_infos.phone_number", f"{_CREDIT}.sections")
        .select(
            *id_cols,
            "phone.phone_number",
            F.posexplode("phone.credit_info.sections").alias("pos", "section"),
        )
        .select(*id_cols, "phone_number", "pos", "section.*")
    )


def explode_phones(lines: DataFrame) -> DataFrame:
    """Return one row per applicant phone (``mb_infos``) and related phone (``relationPhone_infos``) per response."""
    paths = (
        "idCard",
        "data.mb_infos.phone_number",
        "data.mb_infos.describle",
        "data.relationPhone_infos",
    )
    arrays_df = decode(lines, *paths).select("line_id", "idCard", "data.*")
    return records.explode_arrays(
        arrays_df, ["line_id", "idCard"], ["mb_infos", "relationPhone_infos"]
    )


def _parse(
    lines: DataFrame, paths: tuple[str, ...], enveloped: bool = True
) -> DataFrame:
    return records.parse_response(
        lines, prune_schema(TZ_RESPONSE, *paths) if paths else TZ_RESPONSE, enveloped
    )


def _explode_own_phones(lines: DataFrame, *paths: str) -> DataFrame:
    phone = F.posexplode("data.mb_infos").alias("phone_pos", "phone")
    return decode(lines, "idCard", *paths).select("line_id", "idCard", phone)


def _first_credit_info(payload_col: str) -> Column:
    return F.expr(f"get({payload_col}.mb_infos, 0).credit_info")
