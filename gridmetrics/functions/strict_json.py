"""Strict JSON reading that keeps the kind of every member.

Left to itself, ``from_json`` accepts single quotes and NaN, ignores whatever follows the first value,
and converts between numbers and strings. Feeds are audited here, so none of that may pass unnoticed.

It also refuses some valid documents for the sake of a single member: one of an unexpected kind, a very long number,
deep nesting or repeated names. Ordinary documents are parsed once. Only refused ones get a second reading, in
which every value is first wrapped in an object that spells it out, so that the parser converts nothing.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmetrics.functions.numbers import all_of

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_NO_LIMIT_OPTIONS = dict.fromkeys(("maxNestingDepth", "maxStringLen"), str(2**31 - 1))

# How the first reading declares each kind of member. A `literal` is a string's text, or another value as written.
_FIRST_PASS_TYPES = {
    "string": "variant",
    "int": "int",
    "double": "double",
    "literal": "string",
}
_WRAPPED_VALUE_SCHEMA = "struct<string: string, token: string>"

_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_BARE_VALUE_PATTERN = f"{_NUMBER_PATTERN}|true|false|null"
# A string, with the colon after it if it is a name; a value without quotes; or any other single character.
_TOKEN_PATTERN = (
    rf'(?s)"(?:[^"\\]++|\\.)*+(?:"(?:[ \t\n\r]*+:)?)?|{_BARE_VALUE_PATTERN}|.'
)
# Put before every name in a spelled-out document, so that none is taken for a field of a wrapper.
_NAME_PREFIX = "+"


def parse_json_record(text: Column, members: Mapping[str, str]) -> Column:
    """A struct of the top-level ``members`` of ``text``, or null if that is not one complete JSON object.

    ``members`` maps names to ``string``, ``int``, ``double`` or ``literal``. A member that is missing or of
    another kind is a null field and affects no other. Of repeated members the last counts.
    """

    def typed(loose: Column) -> Column:
        fields = (
            (_variant_as_string(loose[name]) if kind == "string" else loose[name])
            for name, kind in members.items()
        )
        # The parser spells -0 as 0, so a literal 0 needs the second reading.
        trusted = (
            ~loose[name].eqNullSafe("0")
            for name, kind in members.items()
            if kind == "literal"
        )
        return F.when(all_of([loose.isNotNull(), *trusted]), named(fields))

    def retyped(spelled: Column) -> Column:
        fields = (
            _parse_wrapped_value(spelled[_NAME_PREFIX + name], kind)
            for name, kind in members.items()
        )
        return F.when(spelled.isNotNull(), named(fields))

    def named(fields: Iterable[Column]) -> Column:
        return F.struct(*(field.alias(name) for name, field in zip(members, fields)))

    first = ", ".join(
        f"`{name}`: {_FIRST_PASS_TYPES[kind]}" for name, kind in members.items()
    )
    second = ", ".join(
        f"`{_NAME_PREFIX}{name}`: {_WRAPPED_VALUE_SCHEMA}" for name in members
    )
    return F.coalesce(
        _bind_once(_parse_complete_object(text, f"struct<{first}>"), typed),
        _bind_once(_parse_with_wrapped_values(text, f"struct<{second}>"), retyped),
    )


def json_member_types(text: Column) -> Column:
    """A list of ``field, json_type`` for the top-level members, or null if ``text`` is no complete JSON object.

    The type is ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``.
    """

    def listed(
        members: Column, skipped: int, kind: Callable[[Column], Column]
    ) -> Column:
        def describe(entry: Column) -> Column:
            name = F.substr(entry["key"], F.lit(skipped + 1))
            return F.struct(
                name.alias("field"), kind(entry["value"]).alias("json_type")
            )

        return F.transform(F.map_entries(members), describe)

    return F.coalesce(
        listed(
            _parse_complete_object(text, "map<string, variant>"), 0, _variant_json_type
        ),
        listed(
            _parse_with_wrapped_values(text, f"map<string, {_WRAPPED_VALUE_SCHEMA}>"),
            len(_NAME_PREFIX),
            _wrapped_json_type,
        ),
    )


def _parse_complete_object(
    text: Column, schema: str, options: Mapping[str, str] = _STRICT_OPTIONS
) -> Column:
    """``text`` parsed as ``schema``, a struct or a map, if it is one complete JSON object that fits it.

    The text is parsed inside an envelope that ends with the text's own hash. The parser only arrives at
    that seal by reading all of the text, which rules out trailing garbage without a second parse.
    """
    seal = F.xxhash64(text)
    envelope = F.concat(
        F.lit('{"items":['), text, F.lit('],"seal":'), seal.cast("string"), F.lit("}")
    )

    def unwrap(result: Column) -> Column:
        whole = (
            result["broken"].isNull()
            & (result["seal"] == seal)
            & (F.array_size(result["items"]) == 1)
        )
        return F.when(whole, F.get(result["items"], 0))

    return _bind_once(
        F.from_json(
            envelope, f"items array<{schema}>, seal bigint, broken string", options
        ),
        unwrap,
    )


def _parse_with_wrapped_values(text: Column, schema: str) -> Column:
    """Parse ``text`` with each value other than an object wrapped in one, which is valid exactly if the text is."""

    def wrap(token: Column) -> Column:
        is_quoted = token.startswith('"')
        return (
            F.when(
                is_quoted & token.endswith(":"),
                F.concat(F.lit(f'"{_NAME_PREFIX}'), F.substr(token, F.lit(2))),
            )
            .when(is_quoted, F.concat(F.lit('{"string":'), token, F.lit("}")))
            .when(
                token.rlike(rf"\A(?:{_BARE_VALUE_PATTERN})"),
                F.concat(F.lit('{"token":"'), token, F.lit('"}')),
            )
            .when(token == "[", '{"token":"[","elements":[')
            .when(token == "]", "]}")
            .otherwise(token)
        )

    spelled_out = F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), wrap), ""
    )
    bare = F.btrim(text, F.lit(" \t\n\r"))
    parsed = _bind_once(
        spelled_out,
        lambda wrapped: _parse_complete_object(
            wrapped, schema, _STRICT_OPTIONS | _NO_LIMIT_OPTIONS
        ),
    )
    return F.when(bare.startswith("{") & bare.endswith("}"), parsed)


def _parse_wrapped_value(member: Column, kind: str) -> Column:
    if kind == "string":
        return member["string"]
    if kind == "literal":
        return F.coalesce(member["string"], F.nullif(member["token"], F.lit("null")))
    return F.regexp_substr(
        member["token"], F.lit(r"\A-?[0-9]+\z" if kind == "int" else _NUMBER_PATTERN)
    ).try_cast(kind)


def _wrapped_json_type(member: Column) -> Column:
    token = member["token"]
    return (
        F.when(member["string"].isNotNull(), "string")
        .when(token.isNull(), "object")
        .when(token == "[", "array")
        .when(token == "null", "null")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _variant_json_type(member: Column) -> Column:
    kind = F.schema_of_variant(member)
    return (
        F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"), "number")
        .when(kind == "VOID", "null")
        .otherwise(F.lower(F.substring_index(kind, "<", 1)))
    )


def _variant_as_string(member: Column) -> Column:
    return F.when(F.schema_of_variant(member) == "STRING", member.cast("string"))


def _bind_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function(value)`` with ``value`` evaluated once, however often the function uses it."""
    return F.transform(F.array(value), function)[0]
