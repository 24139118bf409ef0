"""Reading untrusted JSON text into typed columns, inside the JVM.

``from_json`` alone falls short on provider data in three ways: it accepts text after the closing brace, it
drops a whole list when one element has the wrong type, and it cannot open an object that was sent as a
string. :func:`parse_object` therefore reads a line with one typed ``from_json`` call, and only where that
reports a mismatch reads it again in a slower, forgiving way.

The expressions follow the shape of the schema and are assembled as SQL text, which reaches the JVM in one
call instead of one call per node.
"""

from collections.abc import Callable, Collection
from functools import partial
from secrets import token_hex
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    MapType,
    StructField,
    StructType,
)

from riskfeeds.schemas import map_type, struct_type

# Drawn anew in every process, so that no line can contain it.
_SENTINEL_KEY = f"k{token_hex(8)}"

CORRUPT_FIELD = f"broken_{_SENTINEL_KEY}"
"""A boolean field that a nested level may declare, to learn that it was present but held no object.

No line can know its name, so it is only ever computed and never read from the data.
"""

_PARSER_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'mismatch')"
)


class EncodedObjects(NamedTuple):
    """Says that the object under any top-level key may arrive as a string that holds it.

    Under the keys in ``at_any_level``, so may every deeper object; their schemas hold only objects and text.
    """

    at_any_level: Collection[str] = ()


def parse_object(
    text: str, schema: StructType | MapType, encoded: EncodedObjects | None = None
) -> Column:
    """Parse the SQL expression ``text``; null unless it is exactly one JSON object.

    A value that is not the declared object, list or 32-bit integer reads as null and spoils nothing around
    it. A text field takes any value: a string gives its content, anything else its JSON text.
    """
    return F.expr(
        _parse_with_fallback(
            text,
            schema,
            partial(_parse_by_member, encoded) if encoded else _parse_via_variant,
        )
    )


def json_int(variant: str) -> Column:
    """The variant named by ``variant`` if it is a 32-bit JSON integer; null for ``"5"`` or ``5.0``."""
    return F.expr(_cast_to_schema(variant, IntegerType()))


def json_entries(json_object: Column) -> Column:
    """The ``(key, value)`` pairs of an object parsed as a map. Of a key given twice, the last counts."""
    keys = F.map_keys(json_object)
    pairs = F.map_entries(json_object)
    last_ones = F.filter(
        pairs,
        lambda pair, index: ~F.array_contains(
            F.slice(keys, index + 2, F.size(keys)), pair["key"]
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), pairs).otherwise(
        last_ones
    )


def get_json_member(json_object: str, key: str) -> Column:
    """One value of an object parsed as a map. Of a key given twice, the last counts."""
    from_end = F.array_position(F.reverse(F.map_keys(json_object)), key).cast("int")
    return F.get(F.map_values(json_object), F.size(json_object) - from_end)


def quoted(name: str) -> str:
    """A JSON key as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _bind(value: str, name: str, body: str) -> str:
    """Evaluate ``value`` once and use it in ``body`` under ``name``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_strict(text: str, schema: DataType, then: Callable[[str], str] = str) -> str:
    """``then`` of the object in ``text``, or of null unless all of it fits the schema.

    The text is read inside a frame that it cannot forge. Anything after its first value breaks the frame, lengthens
    its list, adds a key to it or cuts off its seal.
    """
    framed = f"""concat('{{"{_SENTINEL_KEY}":{{"items":[', {text}, '],"{_SENTINEL_KEY}":null}}}}')"""
    frame = (
        f"struct<{_SENTINEL_KEY}:map<string,array<{_to_ddl(schema)}>>,mismatch:string>"
    )
    parsed = f"from_json({framed}, {_sql_literal(frame)}, {_PARSER_OPTIONS})"
    items = f"frame.{_SENTINEL_KEY}['items']"
    whole = f"frame.mismatch IS NULL AND get(map_keys(frame.{_SENTINEL_KEY}), 1) = '{_SENTINEL_KEY}' AND size({items}) = 1"
    return _bind(parsed, "frame", then(f"if({whole}, {items}[0], NULL)"))


def _parse_with_fallback(
    text: str, schema: DataType, forgiving: Callable[[str, DataType], str]
) -> str:
    """One typed read of an object, and a ``forgiving`` one only where a mismatch is possible and happens."""
    if not isinstance(schema, StructType | MapType):
        return text
    typed = _parse_strict(text, schema)
    return (
        typed
        if schema == _shallow_schema(schema)
        else f"coalesce({typed}, {forgiving(text, schema)})"
    )


def _shallow_schema(schema: StructType | MapType) -> StructType | MapType:
    """The schema with every value read as text, which any JSON object fits."""
    return map_type() if isinstance(schema, MapType) else struct_type(*schema.names)


def _parse_by_member(encoded: EncodedObjects, text: str, schema: StructType) -> str:
    """Read each top-level member as text and parse it anew, which treats objects and encoded objects alike."""

    def read(member_text: str, field: StructField) -> str:
        forgiving = (
            _parse_recursively
            if field.name in encoded.at_any_level
            else _parse_via_variant
        )
        return _parse_with_fallback(member_text, field.dataType, forgiving)

    return _parse_member_strings(text, schema, read)


def _parse_recursively(text: str, schema: DataType) -> str:
    """Read the members of every level as text and parse them anew."""
    if isinstance(schema, MapType):
        values = _parse_recursively("member", schema.valueType)
        return f"transform_values({_parse_strict(text, map_type())}, (name, member) -> {values})"
    if isinstance(schema, StructType):
        return _parse_member_strings(
            text,
            schema,
            lambda member_text, field: _parse_recursively(member_text, field.dataType),
        )
    return text


def _parse_member_strings(
    text: str, schema: StructType, read: Callable[[str, StructField], str]
) -> str:
    def assemble(level: str) -> str:
        values = {
            field.name: read(f"{level}.{quoted(field.name)}", field) for field in schema
        }
        if CORRUPT_FIELD in values:
            return f"if(frame IS NULL, NULL, {_sql_struct({**values, CORRUPT_FIELD: f'{level} IS NULL'})})"
        return f"if({level} IS NULL, NULL, {_sql_struct(values)})"

    return _parse_strict(text, _shallow_schema(schema), assemble)


def _parse_via_variant(text: str, schema: DataType) -> str:
    """Parse without a schema, which keeps every value's JSON type, and then keep the values that fit."""
    framed = f"""concat('[', {text}, ',"{_SENTINEL_KEY}"]')"""
    whole = f"try_variant_get(frame, '$[1]', 'string') = '{_SENTINEL_KEY}'"
    value = _cast_to_schema("variant_get(frame, '$[0]')", schema)
    return _bind(f"try_parse_json({framed})", "frame", f"if({whole}, {value}, NULL)")


def _cast_to_schema(variant: str, schema: DataType) -> str:
    """Cast a variant to the schema. Integers need care, as a plain cast would accept ``"5"`` and ``5.7``."""
    if isinstance(schema, IntegerType):
        return f"if(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS int), NULL)"
    if not _contains_integer_type(schema):
        return f"try_cast({variant} AS {_to_ddl(schema)})"
    if isinstance(schema, ArrayType):
        element = _cast_to_schema("element", schema.elementType)
        return f"transform(try_cast({variant} AS array<variant>), element -> {element})"
    members = ",".join(f"{quoted(name)}:variant" for name in schema.names)
    values = {
        field.name: _cast_to_schema(f"level.{quoted(field.name)}", field.dataType)
        for field in schema
    }
    body = f"if(level IS NULL, NULL, {_sql_struct(values)})"
    return _bind(f"try_cast({variant} AS struct<{members}>)", "level", body)


def _contains_integer_type(schema: DataType) -> bool:
    if isinstance(schema, ArrayType):
        return _contains_integer_type(schema.elementType)
    if isinstance(schema, StructType):
        return any(_contains_integer_type(field.dataType) for field in schema)
    return isinstance(schema, IntegerType)


def _to_ddl(schema: DataType) -> str:
    if isinstance(schema, ArrayType):
        return f"array<{_to_ddl(schema.elementType)}>"
    if isinstance(schema, MapType):
        return f"map<string,{_to_ddl(schema.valueType)}>"
    if isinstance(schema, StructType):
        return (
            "struct<"
            + ",".join(
                f"{quoted(field.name)}:{_to_ddl(field.dataType)}" for field in schema
            )
            + ">"
        )
    return schema.simpleString()


def _sql_struct(values: dict[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"{_sql_literal(name)}, {value}" for name, value in values.items())
        + ")"
    )


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
