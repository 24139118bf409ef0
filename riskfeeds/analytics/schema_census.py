"""Profile the JSON paths and value types observed in provider feeds, regardless of their declared schemas."""

import json
import sys
from collections.abc import Iterator, Mapping
from functools import cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeeds.operators.records import union_labelled

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPE_NAMES = {
    dict: "object",
    list: "list",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_PATH_STATS_SCHEMA = "path string, kind string, lines bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"


def profile_schemas(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the line count and first and last seen timestamps per feed, JSON path and value type.

    Array elements use the array's path followed by ``[]``. JSON embedded in strings is not parsed. Spark has no
    recursive expressions, so each task traverses its lines in Python and emits only partial aggregates.
    """
    partial_stats = {
        name: lines.select("line", "landed_at").mapInArrow(
            _count_paths, _PATH_STATS_SCHEMA
        )
        for name, lines in feeds.items()
    }
    return (
        union_labelled("feed", partial_stats)
        .groupBy("feed", "path", "kind")
        .agg(
            F.sum("lines").alias("lines"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoder = _JsonPathEncoder()
        line_codes = pa.array(
            [list(encoder.codes_in(line)) for line in batch["line"].to_pylist()],
            pa.list_(pa.int32()),
        )
        counts = (
            pa.table(
                {
                    "code": line_codes.flatten(),
                    "at": batch["landed_at"].take(line_codes.value_parent_indices()),
                }
            )
            .group_by("code", use_threads=False)
            .aggregate([("at", "count"), ("at", "min"), ("at", "max")])
        )
        paths = pa.array(
            [path[1:].encode(errors="replace") for path, _ in encoder.codes],
            pa.string(),
        )
        type_names = pa.array(
            [_JSON_TYPE_NAMES[value_type] for _, value_type in encoder.codes],
            pa.string(),
        )
        yield from pa.table(
            {
                "path": paths.take(counts["code"]),
                "kind": type_names.take(counts["code"]),
                "lines": counts["at_count"],
                "first_seen": counts["at_min"],
                "last_seen": counts["at_max"],
            }
        ).to_batches()


class _JsonPathEncoder:
    """Dictionary-encodes the ``(path, type)`` pairs in JSON lines as integers. Paths have a leading dot."""

    def __init__(self):
        self.codes: dict[tuple[str, type], int] = {}
        # int() rejects the constants NaN and Infinity, which are not valid JSON.
        self._decoder = json.JSONDecoder(parse_int=float, parse_constant=int)
        # Most objects repeat the same keys and types, so cache each layout.
        self._layout = cache(self._new_layout)

    def codes_in(self, line: str) -> set[int]:
        """Return the codes of all values in a line, or an empty set if it is not a JSON object."""
        try:
            root = self._decoder.decode(line)
        except (ValueError, RecursionError):
            return set()
        line_codes: set[int] = set()
        stack = [("", root)] if isinstance(root, dict) else []
        while stack:
            path, container = stack.pop()
            keys, values = (
                (tuple(container), container.values())
                if isinstance(container, dict)
                else (None, container)
            )
            codes, nested = self._layout(path, keys, tuple(map(type, values)))
            line_codes |= codes
            for key_or_index, nested_path in nested:
                stack.append((nested_path, container[key_or_index]))
        return line_codes

    def _new_layout(
        self,
        parent_path: str,
        keys: tuple[str, ...] | None,
        value_types: tuple[type, ...],
    ) -> tuple[set, list]:
        codes, nested = set(), []
        for key_or_index, value_type in zip(
            keys or range(len(value_types)), value_types
        ):
            path = f"{parent_path}.{key_or_index}" if keys else f"{parent_path}[]"
            codes.add(self.codes.setdefault((path, value_type), len(self.codes)))
            if value_type in (dict, list):
                nested.append((key_or_index, path))
        return codes, nested
