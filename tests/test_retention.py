"""Tests that the retention job purges all expired data and nothing else. All personal data and calls are synthetic."""

from riskfeeds.jobs import retention
from riskfeeds.sources import landing
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.lines import hours_after_start, landed

OLD, CUTOFF = 9, 10

# Table name -> list of (line, landing hour, expected purge reason or None if retained).
RETENTION_CASES = {
    "br_responses": [
        ({"idCard": "gone", "swift_number": "own"}, OLD, "expired"),
        ({"idCard": "gone", "swift_number": "shared"}, OLD, "expired"),
        ({"idCard": "7x", "swift_number": "shared"}, OLD, None),
        ({"idCard": " ", "swift_number": "nameless"}, CUTOFF, None),
        ("cut off {", OLD, "unattributed"),
    ],
    "manual_responses": [({"idCard": " 7X ", "swift_number": "own"}, CUTOFF, None)],
    "br_special_flat": [
        ({"swift_number": "own"}, CUTOFF, "expired"),
        ({"swift_number": "shared"}, OLD, None),
        ({"swift_number": "nameless"}, OLD, "unattributed"),
        ({"swift_number": "unknown", "idCard": "gone"}, CUTOFF, None),
    ],
    "tz_payloads": [
        ({"basic_info": {"idcard": "GONE"}, "idCard": "7x"}, OLD, "expired")
    ],
    "report_archive": [
        ('"A, b",7x', OLD, None),
        ("7x,gone", OLD, "expired"),
        ("", OLD, "unattributed"),
    ],
}


def test_purge_accounts_for_every_line_and_is_idempotent(spark, tmp_path):
    tables = {
        name: landed(spark, *list(zip(*cases))[:2])
        for name, cases in RETENTION_CASES.items()
    }
    purge_log_df = retention.purge(
        tables, hours_after_start(CUTOFF), f"{tmp_path}/kept", f"{tmp_path}/log"
    )
    purge_reasons = {
        (name, line_id): case[2]
        for name, cases in RETENTION_CASES.items()
        for line_id, case in enumerate(cases)
    }
    assert_same_rows(
        purge_log_df,
        [
            (*line_key, "part.json", reason)
            for line_key, reason in purge_reasons.items()
            if reason
        ],
    )

    retained_tables = {
        name: landing.read_table(spark, f"{tmp_path}/kept/{name}.parquet")
        for name in RETENTION_CASES
    }
    for name, landing_df in tables.items():
        assert_same_rows(
            retained_tables[name],
            [
                row
                for row in collect_rows(landing_df)
                if not purge_reasons[name, row[0]]
            ],
        )
    assert retention.find_lines_to_purge(
        retained_tables, hours_after_start(CUTOFF)
    ).isEmpty()
