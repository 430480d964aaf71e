"""Encode and decode JSON messages, with strict syntax validation and lenient field conversion.

`from_json` stops after the first value and ignores trailing content, so it would accept `{"a": 1} junk`. Each payload
is therefore parsed as the first element of an array that ends in a random sentinel. The sentinel is the second
element only if the payload is exactly one well-formed value.

Members are read as strings and cast afterwards, so an invalid field does not affect its message or the other fields.

Typical messages need only this one parse. However, the parser rejects oversized numbers and names and deep nesting,
and reformats numbers when converting them to strings. Only messages that it rejects or may have reformatted go
through a slower fallback parse.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    concat_ws,
    exists,
    expr,
    format_string,
    from_json,
    get,
    left,
    lit,
    lower,
    map_keys,
    nullifzero,
    regexp_replace,
    reverse,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from paysieve import schemas

MEMBER_MAP = MapType(schemas.TEXT, schemas.TEXT)

_VALUES = "__values__"
_END_SENTINEL = f"end_{secrets.token_hex(12)}"
_CORRUPT_RECORD_COLUMN = "__broken__"

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_UNLIMITED_OPTIONS = _STRICT_OPTIONS | dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)

_DECIMAL_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
_INTEGER_PATTERN = r"\A[+-]?+\d++\z"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_VALID_STRING_PREFIX_PATTERN = (
    r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+("?)'
)
_STRING_MARKER = "~"
_BLANK_PATTERN = r"\A[ \t\n\r]*+\z"

# Matches a newline followed by the parser's output for an array, object, decimal, overflow or negative zero.
_MAYBE_REFORMATTED_PATTERN = r'\n(?:[\[{"]|(?:-?\d++\.\d++(?:E-?\d++)?+|0)\n)'

# Rewrites a well-formed object so that every non-null value is a string containing its source text. Among the brackets
# inside the outer braces, a nested value ends at the n-th closing bracket if it precedes the (n+1)-th opening bracket.
# Each `transform(array(x), name -> ...)[0]` just binds `x` to a name.
_QUOTE_VALUES_SQL = r"""
transform(array(regexp_extract_all(%s, r'"(?:[^"\\]++|\\.)*+"|[^"{}\[\],:\s]++|\S', 0)), tokens ->
  transform(array(struct(filter(sequence(1, size(tokens) - 1), at -> tokens[at] IN ('{', '[')) AS opens,
                         filter(sequence(0, size(tokens) - 2), at -> tokens[at] IN ('}', ']')) AS closes)), it ->
    transform(array(sort_array(concat(
        array(0, size(tokens)),
        filter(it.opens, (at, n) -> get(it.closes, n - 1) > at IS NOT TRUE),
        transform(filter(it.closes, (at, n) -> get(it.opens, n + 1) < at IS NOT TRUE), at -> at + 1)))), cuts ->
      array_join(transform(
        flatten(transform(
          transform(sequence(1, size(cuts) - 1), n -> slice(tokens, cuts[n - 1] + 1, cuts[n] - cuts[n - 1])),
          (piece, n) -> if(mod(n, 2) = 1, array(array_join(piece, '')), piece))),
        (token, at) -> CASE
          WHEN mod(at, 4) = 1 AND length(token) > 1000 THEN '""'
          WHEN mod(at, 4) = 3 AND token <> 'null' AND NOT startswith(token, '"')
            THEN concat('"', regexp_replace(token, r'["\\]', r'\\$0'), '"')
          ELSE token END), ''))[0])[0])[0]
"""


def build_member_schema(names: Sequence[str]) -> StructType:
    """Build a schema that reads the members in `names` as strings. Use `MEMBER_MAP` to read all members."""
    return schemas.build_schema(**dict.fromkeys([*names, _END_SENTINEL], schemas.TEXT))


def mark_strings(payload: Column) -> Column:
    """Prefix every JSON string in `payload` with a marker, so "1" and 1 stay distinct when both are read as strings."""
    return regexp_replace(payload, _STRING_PATTERN, f'"{_STRING_MARKER}$1')


def parse(payload: str, schema: DataType) -> Column:
    """Run the fast-path parse on the `payload` column. Pass the result to `extract_members`."""
    wrapped = concat(
        lit(f'{{"{_VALUES}":['), payload, lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    return from_json(
        wrapped,
        schemas.build_schema(
            **{_VALUES: ArrayType(schema), _CORRUPT_RECORD_COLUMN: schemas.TEXT}
        ),
        _STRICT_OPTIONS,
    )


def extract_members(
    parsed: Column, payload: str, schema: DataType, verbatim: Sequence[str] = ()
) -> Column:
    """Extract the members of the `payload` column. Returns null unless it is exactly one well-formed JSON object.

    Args:
        verbatim: Names of the members whose numbers must keep their original formatting.
    """
    members = get(parsed[_VALUES], 0)
    sentinel = get(parsed[_VALUES], 1)
    use_fast_path = (
        parsed[_CORRUPT_RECORD_COLUMN].isNull()
        & members.isNotNull()
        & sentinel[_END_SENTINEL].isNotNull()
    )
    if verbatim:
        joined_values = concat_ws(
            "\n", lit(""), *[members[name] for name in verbatim], lit("")
        )
        use_fast_path &= ~joined_values.rlike(_MAYBE_REFORMATTED_PATTERN)
    is_object = col(payload).rlike(r"\A\s*+\{") & is_well_formed(col(payload))
    fallback_members = from_json(
        expr(_QUOTE_VALUES_SQL % payload), schema, _UNLIMITED_OPTIONS
    )
    return when(use_fast_path, members).when(is_object, fallback_members)


def is_well_formed(payload: Column) -> Column:
    """Check whether `payload` is exactly one well-formed JSON value, of any type and size."""
    stripped = regexp_replace(payload, _VALID_STRING_PREFIX_PATTERN, '"$1')
    # Only a single value is valid both inside an array and after a key. The parser skips both without converting them.
    wrapped = format_string(f'{{"a":[%1$s],"b":%1$s,"{_END_SENTINEL}":true}}', stripped)
    parsed = from_json(
        wrapped,
        schemas.build_schema(
            **{_END_SENTINEL: schemas.BOOLEAN, _CORRUPT_RECORD_COLUMN: schemas.TEXT}
        ),
        _UNLIMITED_OPTIONS,
    )
    return payload.isNotNull() & exists(
        array(parsed),
        lambda x: x[_END_SENTINEL].isNotNull() & x[_CORRUPT_RECORD_COLUMN].isNull(),
    )


def is_empty(payload: Column) -> Column:
    """Check whether `payload` is null, empty or only JSON whitespace."""
    return payload.isNull() | payload.rlike(_BLANK_PATTERN)


def cast_member(text: Column, data_type: DataType) -> Column:
    """Cast a member's text to `data_type`, whether or not it was quoted in the JSON. Returns null if it is invalid."""
    if data_type == schemas.DOUBLE:
        return when(
            text.rlike(_DECIMAL_PATTERN), _finite_or_null(text.try_cast(data_type))
        )
    if data_type in (schemas.INT, schemas.LONG):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if data_type == schemas.BOOLEAN:
        return when(lower(text) == "true", True).when(lower(text) == "false", False)
    return text


def last_position(members: Column, name: str) -> Column:
    """Return the negative index of the last `name` key in a map parsed after `mark_strings`, or null if absent."""
    return -nullifzero(
        array_position(reverse(map_keys(members)), _STRING_MARKER + name).cast("int")
    )


def has_json_type(value: Column, data_type: DataType) -> Column:
    """Check whether a value parsed after `mark_strings` has the JSON type that corresponds to `data_type`."""
    if data_type == schemas.TEXT:
        return value.startswith(_STRING_MARKER)
    if data_type == schemas.BOOLEAN:
        return value.isin("true", "false")
    if data_type == schemas.DOUBLE:
        # Anything other than a string, object, array or boolean is a number, even if it overflows a double.
        return ~left(value, lit(1)).isin(_STRING_MARKER, "{", "[", "t", "f")
    return cast_member(value, data_type).isNotNull()


def encode(schema: StructType) -> Column:
    """Serialize the columns in `schema` as a single-line JSON object. JSON has no NaN or infinity; they become null."""
    values = [
        (
            _finite_or_null(col(field.name)).alias(field.name)
            if field.dataType == schemas.DOUBLE
            else field.name
        )
        for field in schema
    ]
    return to_json(struct(*values), {"ignoreNullFields": "false"})


def _finite_or_null(number: Column) -> Column:
    return when(F.abs(number) < float("inf"), number)
