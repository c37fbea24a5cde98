"""Parse and normalize free-form strings. Values that cannot be parsed become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted boolean strings, matched case-insensitively.
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")


def cast_if_matching(column: str, pattern: str, data_type: str) -> Column:
    """Cast strings that fully match the pattern. A plain cast is more permissive than the source formats."""
    return F.expr(
        rf"try_cast(IF(`{column}` RLIKE r'^(?:{pattern})\z', `{column}`, NULL) AS {data_type})"
    )


def parse_flag(column: str) -> Column:
    """Parse one of ``TRUE_VALUES`` or ``FALSE_VALUES`` as a boolean."""
    return cast_if_matching(
        column, f"(?i:{'|'.join(TRUE_VALUES + FALSE_VALUES)})", "boolean"
    )


def parse_number(column: str) -> Column:
    """Parse a decimal number as a double. Unlike a cast, this rejects ``NaN``, ``inf`` and ``5d``."""
    return cast_if_matching(
        column, r"\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*", "double"
    )


def parse_unsigned_integer(column: str) -> Column:
    """Parse a digits-only string as a bigint."""
    return cast_if_matching(column, r"\d+", "bigint")


def true_unless_stated(column: str) -> Column:
    """Default a null boolean to true."""
    return F.expr(f"coalesce(`{column}`, true)")


def normalized(column: str) -> Column:
    """Lowercase the string and trim surrounding spaces. Tabs count as content and are preserved."""
    return F.expr(f"lower(trim(`{column}`))")


def name_case(column: str) -> Column:
    """Trim surrounding spaces and capitalize each space-separated word: ``O'neil-smith Van Der``."""
    return F.expr(f"initcap(trim(`{column}`))")


def extract_reference_id(reference: Column | str, resource_type: str) -> Column:
    """Return everything after the first ``<resource_type>/`` in a reference, or an empty string if there is no match."""
    return F.regexp_extract(reference, f"(?s){resource_type}/(.*)", 1)


def is_non_empty(column: str) -> Column:
    """Return a predicate that matches strings that are neither null nor empty."""
    return F.expr(f"`{column}` <> ''")
