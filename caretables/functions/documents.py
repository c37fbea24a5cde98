"""Extract values from JSON strings.

Paths look like ``name[0].family``. A path yields null if it is missing, is JSON null or traverses a
value of the wrong type. Numbers, booleans, arrays and objects are returned as compact JSON.
"""

import json
import re
from collections.abc import Iterable, Mapping
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caretables.operators.stack import union_by_name
from caretables.sources.scratch import stage_df

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit')"
_PARSED_COLUMNS = "_exact, _json, _flat, _fits"

_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NUMBER = r"-?\d[\d.eE+-]*+"
_UP_TO_VALUE = (
    rf'\G((?:[^"\d-]++|"{_STRING_BODY}"\s*+:)*+)(?:("){_STRING_BODY}(")|{_NUMBER})'
)
_QUOTED_BACKSLASH_OR_SURROGATES = r"(\\{4})|\\(\\uD[89AB]..)\\(\\uD[C-F]..)"

# Spark's JSON readers parse numbers as doubles. "Long" numbers have too many digits, or too large an exponent, to round-trip.
_LONG_NUMBER = r"-?+(?:[\d.]{16}|[\d.]++[eE][+-]?+\d\d)"
_NUMBER_VALUE = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+(?!\s*:)"
_UP_TO_LONG_NUMBER = rf'\G((?:[^"\d-]++|"{_STRING_BODY}"|(?!{_LONG_NUMBER}){_NUMBER})*+)({_NUMBER_VALUE})'

# A Unicode noncharacter, reserved for internal use. It prefixes strings that encode a long number.
_NUMBER_MARKER = "\ufdd0"

_LEVELS_PER_PASS = 4


def with_json_fields(df: DataFrame, column: str, paths: Mapping[str, str]) -> DataFrame:
    """Add one string column per path, and ``is_object``: whether the input is one complete JSON object.

    Each document is parsed once, using a schema derived from the paths. The few that do not match the
    schema or contain a long number are reparsed path by path, so that one mismatched field never affects
    the others and numbers keep their precision.
    """
    field_exprs = [
        f"CASE WHEN _fits THEN {_build_accessor_sql(path)} WHEN is_object THEN {_restore_numbers_sql(_extract_value_sql(path))} END"
        f" AS `{name}`"
        for name, path in paths.items()
    ]
    schemas = _build_schema_from_paths(
        ["id", *paths.values()]
    ), _build_schema_from_paths(["id", *filter(str.isalnum, paths.values())])
    return _parse_documents(df, column, *schemas).selectExpr(
        f"* EXCEPT ({_PARSED_COLUMNS})", *field_exprs
    )


def with_json_object(
    df: DataFrame, column: str, schema: StructType, name: str
) -> DataFrame:
    """Add the document as a struct with the given schema; null unless it is one complete JSON object.

    As in ``with_json_fields``, a field of the wrong type becomes null without affecting the others. Long
    numbers are encoded as strings, so they survive further parsing, until ``restore_long_numbers`` is applied.
    """
    fields_sql = ", ".join(
        f"IF(_fits, {_build_accessor_sql(field.name)}, from_json(_exact, 'struct<{field.simpleString()}>').{field.name})"
        f" AS {field.name}"
        for field in schema
    )
    struct_sql = f"IF(is_object, struct({fields_sql}), NULL) AS `{name}`"
    parsed_df = _parse_documents(
        df, column, schema.simpleString(), _build_schema_from_paths(["id"])
    )
    return parsed_df.selectExpr(f"* EXCEPT ({_PARSED_COLUMNS}, is_object)", struct_sql)


def restore_long_numbers(column: str) -> Column:
    """Restore the original long number literals in a string produced by ``with_json_object``."""
    return F.expr(
        f"IF(contains(`{column}`, '{_NUMBER_MARKER}'), {_restore_numbers_sql(f'`{column}`')}, `{column}`)"
    )


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a one-row generator so Spark does not re-evaluate it in every filter that uses it."""
    return F.explode(F.array(value))


def extract_json_text(document: Column | str, path: str) -> Column:
    """Extract the value at a JSON path as a string."""
    return F.get_json_object(document, f"$.{path}")


def extract_json_array(column: str, field_name: str) -> Column:
    """Extract a top-level field as an array of strings; null if the field is not an array."""
    return F.expr(
        f"from_json(`{column}`, '`{field_name}` array<string>').`{field_name}`"
    )


def unescaped_json(column: str) -> Column:
    """Unescape surrogate pairs (characters above U+FFFF) in an array or object returned by Spark's JSON readers.

    Everything but those escapes is encoded as a JSON string, which is then parsed back. Other text is unchanged.
    """
    quoted = f"regexp_replace(to_json(array(`{column}`)), r'{_QUOTED_BACKSLASH_OR_SURROGATES}', '$1$2$3')"
    has_escapes = (
        rf"contains(`{column}`, r'\uD') AND left(`{column}`, 1) IN ('[', '{{')"
    )
    return F.expr(f"IF({has_escapes}, get_json_object({quoted}, '$[0]'), `{column}`)")


def mask_json_values(column: str) -> Column:
    """Replace every string and number value with a fixed placeholder, preserving keys and types."""
    return F.regexp_replace(column, _UP_TO_VALUE, "$1$2 0$3")


def explode_json_paths(df: DataFrame, column: str) -> DataFrame:
    """Explode each JSON object into one row per distinct ``path`` and ``json_type`` of its values.

    Array elements append ``[]`` to the path. Objects are expanded level by level, and the other columns
    must uniquely identify each input row.
    """
    children_sql = """CASE left(_value, 1)
        WHEN '{' THEN transform(map_entries(from_json(_value, 'map<string,string>')),
                                member -> struct(concat_ws('.', path, member.key) AS path, member.value))
        WHEN '[' THEN transform(from_json(_value, 'array<string>'), value -> struct(path || '[]' AS path, value))
        ELSE array() END"""
    json_type_sql = """CASE left(coalesce(part.value, 'null'), 1) WHEN '{' THEN 'object' WHEN '[' THEN 'array'
        WHEN ' ' THEN 'string' WHEN '0' THEN 'number' WHEN 'n' THEN 'null' ELSE 'boolean' END"""
    typed_children_sql = f"transform({children_sql}, part -> struct(part.path, {json_type_sql} AS json_type, part.value AS _value))"
    explode_sql = f"inline(array_append(array_distinct({typed_children_sql}), struct(path, json_type, string(NULL) AS _value)))"

    is_unexpanded = F.expr("coalesce(left(_value, 1) IN ('{', '['), false)")
    path_dfs = []
    null_string = F.lit(None).cast("string")
    pending_df = df.withColumns(
        {
            "path": null_string,
            "json_type": null_string,
            "_value": mask_json_values(column),
        }
    ).drop(column)
    while pending_df is not None:
        for _ in range(_LEVELS_PER_PASS):
            pending_df = pending_df.selectExpr(
                "* EXCEPT (path, json_type, _value)", explode_sql
            )
        staged_df, counts = stage_df(pending_df, unopened=is_unexpanded)
        path_dfs.append(staged_df.filter("path IS NOT NULL").drop("_value"))
        pending_df = staged_df.filter(is_unexpanded) if counts["unopened"] else None
    return union_by_name(path_dfs).distinct()


def with_json_equality(
    df: DataFrame, left_column: str, right_column: str, ignoring: str, name: str
) -> DataFrame:
    """Replace two JSON object columns with a flag for whether they are equal, ignoring one top-level key.

    Key order, whitespace, escapes and number formatting do not matter. Serializing both as variants
    normalizes them, except for long numbers, numbers with an exponent and duplicate keys. Only pairs
    containing one of those fall back to a Python UDF.
    """
    inexact_number_pattern = rf"[:,\[]\s*+(?:{_LONG_NUMBER}|-?+[\d.]++[eE])"

    def canonicalize(column: str) -> Column:
        fields = F.try_parse_json(column).cast("map<string,variant>")
        return F.when(
            ~F.col(column).rlike(inexact_number_pattern),
            F.to_json(F.map_filter(fields, lambda key, _: key != ignoring)),
        )

    needs_fallback = F.isnull(name)
    compared_df = df.withColumn(
        name, canonicalize(left_column) == canonicalize(right_column)
    )
    fallback_inputs = {
        column: F.when(needs_fallback, F.col(column))
        for column in (left_column, right_column)
    }
    result_df, counts = stage_df(
        compared_df.withColumns(fallback_inputs), undecided=needs_fallback
    )
    if counts["undecided"]:
        fallback_df = result_df.filter(needs_fallback).withColumn(
            name, _json_equals(left_column, right_column, ignoring)
        )
        result_df = result_df.filter(~needs_fallback).union(fallback_df)
    return result_df.drop(left_column, right_column)


def _json_equals(left_column: str, right_column: str, ignoring: str) -> Column:
    def parse_number(literal: str) -> tuple[Decimal]:
        """Wrap the parsed number in a tuple, because ``1 == True`` in Python."""
        return (Decimal(literal),)

    def parse_document(text: str) -> dict:
        return json.loads(text, parse_int=parse_number, parse_float=parse_number) | {
            ignoring: None
        }

    @F.arrow_udf("boolean")
    def compare(left_documents: pa.Array, right_documents: pa.Array) -> pa.Array:
        pairs = zip(left_documents.to_pylist(), right_documents.to_pylist())
        return pa.array(
            [parse_document(left) == parse_document(right) for left, right in pairs],
            pa.bool_(),
        )

    return compare(left_column, right_column)


def _parse_documents(
    df: DataFrame, column: str, schema: str, flat_schema: str
) -> DataFrame:
    """Parse each document and add the flags ``is_object`` and ``_fits`` (matches the schema, no long numbers).

    ``_exact`` is the text with long numbers encoded as strings, and ``_json`` is the parsed envelope. Documents
    that fail ``_fits`` are also parsed into ``_flat``, whose top-level string fields accept any object. Both
    flags come from a one-row generator, which prevents predicate pushdown below the parsing.
    """
    has_long_number = rf"`{column}` RLIKE r'[:,\[]\s*+{_LONG_NUMBER}'"
    lossless_sql = f"""IF(_long, regexp_replace(`{column}`, r'{_UP_TO_LONG_NUMBER}', '$1"{_NUMBER_MARKER}$2"'), `{column}`)"""
    envelope_sql = _parse_in_envelope("_exact", schema)
    matches_schema = _is_single_object("_json")
    fallback_sql = f"IF({envelope_sql}.misfit IS NULL AND NOT _long, NULL, {_parse_in_envelope('_exact', flat_schema)})"
    flags_sql = f"{matches_schema} AND NOT _long AS _fits, {matches_schema} OR {_is_single_object('_flat')} AS is_object"
    return (
        df.selectExpr(
            "*", f"string(xxhash64(`{column}`)) AS _seal", f"{has_long_number} AS _long"
        )
        .selectExpr("*", f"{lossless_sql} AS _exact")
        .selectExpr("*", f"{envelope_sql} AS _json", f"{fallback_sql} AS _flat")
        .selectExpr("* EXCEPT (_seal, _long)", f"inline(array(struct({flags_sql})))")
    )


def _parse_in_envelope(column: str, schema: str) -> str:
    """Build SQL that parses the text inside an array, since Spark otherwise ignores anything after the first value.

    Two sentinels containing the text's hash surround it, so it cannot close the array early and appear valid.
    """
    wrapped_sql = f"""concat('{{"found":[{{"_seal":"', _seal, '"}},', `{column}`, ',{{"_seal":"', _seal, '"}}]}}')"""
    return f"from_json({wrapped_sql}, 'found array<{schema.removesuffix('>')},_seal:string>>, misfit string', {_STRICT_JSON_OPTIONS})"


def _is_single_object(envelope: str) -> str:
    sentinels_match = " AND ".join(
        f"get({envelope}.found, {index})._seal <=> _seal" for index in (0, 2)
    )
    return f"({envelope}.misfit IS NULL AND {sentinels_match} AND get({envelope}.found, 1) IS NOT NULL)"


def _extract_value_sql(path: str) -> str:
    """Build the fallback SQL for a path. Duplicate top-level keys use the last value, as in schema-based parsing."""
    return (
        f"get(_flat.found, 1).`{path}`"
        if path.isalnum()
        else f"get_json_object(_exact, '$.{path}')"
    )


def _restore_numbers_sql(text_sql: str) -> str:
    return rf"""regexp_replace({text_sql}, r'"{_NUMBER_MARKER}({_NUMBER})"|\A{_NUMBER_MARKER}({_NUMBER})\z', '$1$2')"""


def _split_path(path: str) -> list[str]:
    return re.findall(r"\w+", path)


def _build_accessor_sql(path: str) -> str:
    accessor = "get(_json.found, 1)"
    for segment in _split_path(path):
        accessor = (
            f"get({accessor}, {segment})"
            if segment.isdigit()
            else f"{accessor}.`{segment}`"
        )
    return accessor


def _build_schema_from_paths(paths: Iterable[str]) -> str:
    """Build a Spark DDL type that covers all the paths, with string leaves."""
    subpaths_by_segment: dict[str, list[str]] = {}
    for first, *rest in filter(None, map(_split_path, paths)):
        subpaths_by_segment.setdefault(first, []).append(".".join(rest))
    if not subpaths_by_segment:
        return "string"
    if all(segment.isdigit() for segment in subpaths_by_segment):
        return f"array<{_build_schema_from_paths(path for subpaths in subpaths_by_segment.values() for path in subpaths)}>"
    fields = ",".join(
        f"`{name}`:{_build_schema_from_paths(subpaths)}"
        for name, subpaths in subpaths_by_segment.items()
    )
    return f"struct<{fields}>"
