"""Helpers for building small test feeds. All names, IDs and phone numbers are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskfeeds.sources.landing import LANDING_SCHEMA

START = datetime(2024, 1, 1)


def hours_after_start(hours: float) -> datetime:
    """Return ``START`` plus the given number of hours."""
    return START + timedelta(hours=hours)


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from literal rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def landed(
    spark: SparkSession,
    lines: Sequence,
    hours: Sequence[float] | None = None,
    first_id: int = 0,
) -> DataFrame:
    """Create a landing DataFrame with one line per hour unless ``hours`` is given. Non-strings are JSON-encoded."""
    hours = range(len(lines)) if hours is None else hours
    numbered_lines = enumerate(zip(lines, hours), first_id)
    rows = (
        (line_id, "part.json", hours_after_start(hour), serialize_line(line))
        for line_id, (line, hour) in numbered_lines
    )
    return table(spark, rows, LANDING_SCHEMA)


def land_file(folder: Path, lines: Iterable) -> str:
    """Atomically write the lines to a new file in ``folder`` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    temp_path = folder / f".{uuid4().hex}"
    temp_path.write_text(
        "".join(f"{serialize_line(line)}\n" for line in lines), encoding="utf-8"
    )
    temp_path.rename(folder / f"{uuid4().hex}.txt")
    return str(folder)


def read_data_files(folder: Path) -> dict[Path, bytes]:
    """Read every file under ``folder``, skipping the hidden and metadata paths that Spark ignores."""
    files = (path for path in folder.rglob("*") if path.is_file())
    return {
        path: path.read_bytes()
        for path in files
        if not any(part[0] in "._" for part in path.relative_to(folder).parts)
    }


def read_text_lines(folder: Path) -> list[str]:
    """Return the sorted lines of all data files under ``folder``."""
    return sorted(
        line
        for content in read_data_files(folder).values()
        for line in content.decode().split("\n")[:-1]
    )


def ja_line(id_card, name="Name", first="2020-01-05", stats=None, **envelope) -> dict:
    """Build a valid JA response."""
    description = json.dumps(stats or {"TJXX_90d": {"regfirsttime": first}})
    return {
        "realName": name,
        "idCard": id_card,
        "data": {"RSL": [{"RS": {"desc": description}}]},
        **envelope,
    }


def tz_line(id_card, loans=1, mobile=None, related=(), **payload) -> dict:
    """Build a valid TZ response."""
    data = {
        "mb_infos": [
            {
                "credit_info": {
                    "eveSums": [{"slice_name": "m1", "loan_offer_sum": loans}]
                }
            }
        ],
        "relationPhone_infos": [{"phone_number": phone} for phone in related],
    }
    return {"idCard": id_card, "mobile": mobile, "data": {**data, **payload}}


def br_line(id_card, months=1, **envelope) -> dict:
    """Build a valid BR response."""
    return {
        "idCard": id_card,
        "ApplyLoanStr": {"m3": {"id": {"nbank": {"tot_mons": months}}}},
        **envelope,
    }


def serialize_line(line) -> str:
    """Return strings unchanged and serialize any other value as JSON."""
    return line if isinstance(line, str) else json.dumps(line, ensure_ascii=False)
