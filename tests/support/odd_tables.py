"""Generate fuzzed landing tables. All corruption is synthetic and far heavier than in real data.

Sample lines get wrongly typed values at random depths, nested objects encoded as JSON strings, skewed identity
and phone keys, and landing timestamps that tie or fall exactly on the jobs' window boundaries.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.compare import TABLE_NAMES

JUNK_VALUES = (
    None,
    "",
    " ",
    "N/A",
    "-1",
    "5",
    "007",
    7,
    -3,
    2**31,
    5.5,
    True,
    [],
    {},
    "[]",
    "{",
    "null",
    "1234567890",
)
EDGE_CASE_NAMES = (
    " ",
    " padded ",
    'a "quote", \\ and comma',
    "two\nlines",
    "tab\t",
    "#hash",
    "𠮷é",
    "",
    None,
)
MALFORMED_LINES = (
    "",
    " \t",
    "null",
    "[]",
    "7",
    '"text"',
    "{}",
    "{'a': 1}",
    '[{"idCard": "P1"}]',
    '{"idCard": "P1"} x',
)

# Falls in the hour skipped when daylight saving time starts in North America.
_START = datetime(2024, 3, 10, 2, 30)
_OFFSETS = [
    timedelta(hours=hours)
    for hours in (-720, -240, -168, -48, -24, -6, -2.5, 0, 6, 12, 24, 48, 720)
]
_JITTER_OFFSETS = [timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1)]


def write_corrupted_tables(samples_dir: str, output_dir: Path, seed: int = 1) -> None:
    """Write a corrupted copy of every landing table in ``samples_dir``."""
    rng = random.Random(seed)
    for name in TABLE_NAMES:
        table = pq.read_table(f"{samples_dir}/{name}.parquet")
        corrupt_line = _corrupt_csv if name == "report_archive" else _corrupt_json
        lines = [
            corrupt_line(line, rng)
            for line in table["line"].to_pylist()
            for _ in range(4)
        ]
        lines += rng.choices(lines, k=len(lines) // 20)
        timestamps = [
            _START + rng.choice(_OFFSETS) + rng.choice(_JITTER_OFFSETS) for _ in lines
        ]
        columns = {
            "line_id": rng.sample(range(-len(lines), 2**40), len(lines)),
            "file_name": [f"{timestamp:%m%d%H%f}.txt" for timestamp in timestamps],
            "landed_at": timestamps,
            "line": lines,
        }
        pq.write_table(
            pa.table(columns, schema=table.schema), output_dir / f"{name}.parquet"
        )


def write_empty_tables(samples_dir: str, output_dir: Path) -> None:
    """Write an empty copy of every landing table, preserving its schema."""
    for name in TABLE_NAMES:
        pq.write_table(
            pq.read_schema(f"{samples_dir}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )


def _corrupt_json(line: str, chance: random.Random) -> str:
    if chance.random() < 0.04:
        return chance.choice((*MALFORMED_LINES, line + line, line[: len(line) // 2]))
    try:
        document = json.loads(line)
    except ValueError:
        return line
    corrupted = _corrupt_value(
        document, "", chance, rate=chance.choice((0, 0, 0.01, 0.05, 0.2))
    )
    return json.dumps(
        corrupted, ensure_ascii=chance.random() < 0.5, separators=(",", ":")
    )


def _corrupt_value(value, key: str, chance: random.Random, rate: float):
    if key and chance.random() < rate:
        return chance.choice(JUNK_VALUES)
    if isinstance(value, dict):
        retained_fields = {
            name: _corrupt_value(member, name, chance, rate)
            for name, member in value.items()
            if chance.random() >= rate
        }
        return (
            json.dumps(retained_fields)
            if key and chance.random() < rate
            else retained_fields
        )
    if isinstance(value, list):
        return [
            _corrupt_value(element, "[]", chance, rate)
            for element in value * chance.choice((1, 1, 1, 2))
        ]
    if key == "desc" and str(value).endswith("}}"):
        return json.dumps(_corrupt_value(json.loads(value), "", chance, rate))
    return _inject_recurring_value(key, value, chance)


def _inject_recurring_value(key: str, value, chance: random.Random):
    if key in ("idCard", "idcard"):
        return _random_identity(chance)
    if key in ("mobile", "phone_number"):
        return "service" if chance.random() < 0.2 else f"1{chance.randrange(400):03}"
    if key in ("swift_number", "report_no"):
        return f"N{chance.choice((0, chance.randrange(150), chance.randrange(150)))}"
    if key in ("realName", "name", "city", "rs_product_name") and chance.random() < 0.2:
        return chance.choice(EDGE_CASE_NAMES)
    if key == "time":
        valid_timestamp = f"{_START + chance.choice(_OFFSETS):%Y-%m-%d %H:%M:%S}"
        return chance.choice(
            (valid_timestamp,) * 8
            + (
                "2024-02-30 10:00:00",
                "2024-03-01",
                f"{valid_timestamp}\n",
                f" {valid_timestamp}",
            )
        )
    return value


def _random_identity(chance: random.Random) -> str:
    id_card = f"P{chance.randrange(90)}"
    return chance.choices(
        (id_card, "HOT", "", f" {id_card.lower()}"), weights=(80, 12, 3, 5)
    )[0]


def _corrupt_csv(line: str, chance: random.Random) -> str:
    if chance.random() < 0.05:
        return chance.choice(("", "  ", "\t", ",", '""', "only a name"))
    name = chance.choice(
        (
            "plain",
            " padded ",
            '"a, \\"b\\" \\\\"',
            '""',
            "",
            "#hash",
            "back\\slash",
            "𠮷é",
        )
    )
    features = line.split(",")[-8:] + ["surplus"]
    return ",".join(
        [
            name,
            _random_identity(chance) or '""',
            *features[: chance.choice((8, 8, 8, 9, 3))],
        ]
    )
