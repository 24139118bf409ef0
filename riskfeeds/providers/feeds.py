"""Definitions of the seven feeds: the provider, validation function and output columns of each."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Generic, NamedTuple, TypeVar

from pyspark.sql import DataFrame

from riskfeeds.operators.validation import select_valid
from riskfeeds.providers import br, ja, tz
from riskfeeds.schemas import (
    BR_FEATURES,
    BR_INTENT_COLUMNS,
    BR_SPECIAL_LIST_COLUMNS,
    JA_FEATURES,
    TZ_FEATURES,
)

Value = TypeVar("Value")


@dataclass(frozen=True)
class Feed:
    """A source directory of line-delimited records from one provider."""

    name: str
    provider: str
    check: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]

    def valid(self, lines: DataFrame) -> DataFrame:
        """Return ``line_id``, ``landed_at`` and the feed's columns for each valid line."""
        return select_valid(self.check(lines)).select(
            "line_id", "landed_at", *self.columns
        )


class PerProvider(NamedTuple, Generic[Value]):
    """One value per provider, such as a path or a DataFrame."""

    ja: Value
    tz: Value
    br: Value

    def by_feed(self) -> dict[str, Value]:
        """Return the values keyed by each provider's response feed name."""
        return {feed.name: value for feed, value in zip(RESPONSE_FEEDS, self)}


JA_RESPONSES = Feed(
    "ja_responses", "ja", ja.check_features, ("realName", "idCard", *JA_FEATURES)
)
TZ_RESPONSES = Feed("tz_responses", "tz", tz.check_features, ("idCard", *TZ_FEATURES))
BR_RESPONSES = Feed("br_responses", "br", br.check_features, ("idCard", *BR_FEATURES))
JA_PAYLOADS = Feed("ja_payloads", "ja", ja.check_carrier, ja.CARRIER_COLUMNS)
TZ_PAYLOADS = Feed("tz_payloads", "tz", tz.check_profile, tz.PROFILE_COLUMNS)
BR_INTENT = Feed("br_intent_flat", "br", br.check_intent, BR_INTENT_COLUMNS)
BR_SPECIAL_LIST = Feed(
    "br_special_flat", "br", br.check_special_list, BR_SPECIAL_LIST_COLUMNS
)

RESPONSE_FEEDS = PerProvider(JA_RESPONSES, TZ_RESPONSES, BR_RESPONSES)
STREAM_FEEDS = (JA_PAYLOADS, TZ_PAYLOADS, BR_INTENT, BR_SPECIAL_LIST)
FEEDS = {feed.name: feed for feed in (*RESPONSE_FEEDS, *STREAM_FEEDS)}


def extract_valid_features(responses: PerProvider[DataFrame]) -> PerProvider[DataFrame]:
    """Extract each provider's report features from its valid response lines."""
    return PerProvider(
        *(feed.valid(lines) for feed, lines in zip(RESPONSE_FEEDS, responses))
    )
