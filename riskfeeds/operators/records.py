"""Parse raw lines into typed records and flat columns. None of these operators shuffle."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, MapType, StructType

from riskfeeds.functions.json_text import (
    CORRUPT_FIELD,
    EncodedObjects,
    parse_object,
    quoted,
)
from riskfeeds.schemas import TEXT, struct_type
from riskfeeds.session import JSON_SETTINGS, set_defaults

KeyPath = str | Sequence[str]
"""A dot-separated path, or a sequence of keys if any key contains a dot."""


def evaluate_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of downstream use.

    Predicate pushdown inlines a projected expression into every filter, including null checks inferred from joins.
    A generator blocks pushdown for its output, while filters on other columns still reach the scan.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def parse(
    df: DataFrame,
    schema: StructType | MapType,
    text: str = "line",
    output_col: str = "record",
    encoded: EncodedObjects | None = None,
) -> DataFrame:
    """Parse the ``text`` column into ``output_col``, which is null where the input is not a JSON object."""
    set_defaults(df.sparkSession, JSON_SETTINGS)
    return evaluate_once(df, output_col, parse_object(text, schema, encoded))


def parse_response(
    lines: DataFrame, schema: StructType, enveloped: bool = True
) -> DataFrame:
    """Parse responses. If not ``enveloped``, parse each line as the ``data`` payload and set other fields to null."""
    if enveloped:
        return parse(lines, schema)
    payload = F.col("record")
    fields = [
        (payload if name == "data" else F.lit(None).cast(TEXT)).alias(name)
        for name in schema.names
    ]
    payloads = parse(lines, schema["data"].dataType)
    return payloads.withColumn("record", F.when(payload.isNotNull(), F.struct(*fields)))


def unpack(parsed: DataFrame) -> DataFrame:
    """Keep the lines that are JSON objects and replace the raw text with one column per top-level key."""
    keep_cols = [name for name in parsed.columns if name not in ("line", "record")]
    return parsed.where(F.col("record").isNotNull()).select(*keep_cols, "record.*")


def extract_keys(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extract the given top-level keys from each JSON object line as strings. Missing keys are null."""
    return unpack(parse(lines, struct_type(*keys)))


def add_path_columns(
    df: DataFrame, paths: Mapping[str, KeyPath], text: str = "line"
) -> DataFrame:
    """Add a string column per named key path. Any level may be an object or a JSON-encoded string of one.

    A missing or null level yields null. A level of any other type yields null and also sets ``broken``.
    ``record`` is null where the input is not a JSON object.
    """
    key_paths = {
        name: tuple(path.split(".") if isinstance(path, str) else path)
        for name, path in paths.items()
    }
    if not key_paths or not all(key_paths.values()):
        raise ValueError("at least one path is needed, and each needs at least one key")
    if conflicting_names := {*df.columns, "record", "broken"}.intersection(key_paths):
        raise ValueError(f"these names are taken: {sorted(conflicting_names)}")
    parsed = df
    value_exprs = {}
    corrupt_checks = {"false"}
    for index, path_group in enumerate(_group_compatible_paths(key_paths.values())):
        column = f"record{index or ''}"
        schema = _build_schema(path_group)
        parsed = parse(
            parsed, schema, text, column, EncodedObjects(at_any_level=schema.names)
        )
        for path in path_group:
            value_exprs[path] = _quote_field_path(column, path)
            corrupt_checks.update(
                f"{_quote_field_path(column, (*path[:depth], CORRUPT_FIELD))} IS TRUE"
                for depth in range(1, len(path))
            )
    return parsed.selectExpr(
        *map(quoted, df.columns),
        "record",
        *(f"{value_exprs[path]} AS {quoted(name)}" for name, path in key_paths.items()),
        f"({' OR '.join(sorted(corrupt_checks))}) AS broken",
    )


def extract_paths(
    df: DataFrame, paths: Mapping[str, KeyPath], text: str = "line"
) -> DataFrame:
    """Replace ``text`` with the columns from :func:`add_path_columns`, dropping rows that are not JSON objects."""
    return (
        add_path_columns(df, paths, text)
        .where(F.col("record").isNotNull())
        .drop("record", text)
    )


def explode_map(df: DataFrame, map_col: str, key_col: str, value_col: str) -> DataFrame:
    """Explode a map column into one row per key and drop the map. For duplicate keys, keep the last value."""
    keep_cols = [name for name in df.columns if name != map_col]
    keys = F.map_keys(map_col)
    keys_if_duplicated = F.when(F.size(F.array_distinct(keys)) < F.size(keys), keys)
    has_later_duplicate = F.array_contains(
        F.slice("_keys", F.col("_place") + 2, F.size("_keys")), F.col(key_col)
    )
    return (
        df.withColumn("_keys", keys_if_duplicated)
        .select(
            *keep_cols,
            "_keys",
            F.posexplode(map_col).alias("_place", key_col, value_col),
        )
        .where(F.col("_keys").isNull() | ~has_later_duplicate)
        .select(*keep_cols, key_col, value_col)
    )


def explode_arrays(
    df: DataFrame, keep_cols: Sequence[str], array_cols: Sequence[str]
) -> DataFrame:
    """Explode several array columns into one row per element, with its ``list_name`` and position ``pos``.

    Struct fields become columns. Fields missing from an array's element schema are null.
    """
    fields = {name: df.schema[name].dataType.elementType.names for name in array_cols}
    columns = dict.fromkeys(field for names in fields.values() for field in names)

    def align_element_schema(name: str) -> str:
        values = (
            f"{f'element.{field}' if field in fields[name] else 'NULL'} AS {field}"
            for field in columns
        )
        element = f"struct('{name}' AS list_name, place AS pos, {', '.join(values)})"
        return f"transform(coalesce({name}, array()), (element, place) -> {element})"

    return df.selectExpr(
        *keep_cols,
        f"inline(concat({', '.join(map(align_element_schema, array_cols))}))",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending a ``label_col`` column with each row's source name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def _quote_field_path(column: str, path: Sequence[str]) -> str:
    return ".".join([column, *map(quoted, path)])


def _group_compatible_paths(
    paths: Iterable[tuple[str, ...]],
) -> list[list[tuple[str, ...]]]:
    """Group the paths so that each group fits one schema. This almost always yields a single group."""
    groups: list[list[tuple[str, ...]]] = []
    for path in paths:
        group = next(
            (
                group
                for group in groups
                if not any(_paths_conflict(path, other) for other in group)
            ),
            None,
        )
        if group is None:
            groups.append(group := [])
        group.append(path)
    return groups


def _paths_conflict(left: tuple[str, ...], right: tuple[str, ...]) -> bool:
    """Return whether one path is a strict prefix of the other, or they diverge at keys that differ only by case."""
    for left_key, right_key in zip(left, right):
        if left_key != right_key:
            return left_key.lower() == right_key.lower()
    return len(left) != len(right)


def _build_schema(paths: Iterable[tuple[str, ...]]) -> StructType:
    """Build the minimal schema for these paths, so that a shared prefix is parsed once."""
    subpaths_by_key = defaultdict(list)
    for key, *rest in paths:
        subpaths_by_key[key].append(tuple(rest))
    return struct_type(
        **{
            key: (
                _build_schema(subpaths).add(CORRUPT_FIELD, BooleanType())
                if subpaths[0]
                else TEXT
            )
            for key, subpaths in subpaths_by_key.items()
        }
    )
