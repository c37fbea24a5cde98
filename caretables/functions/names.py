"""Format column names for use in SQL expressions."""

from collections.abc import Iterable


def quote_identifiers(names: Iterable[str], suffix: str = "") -> str:
    """Return the names as a comma-separated list, each backtick-quoted and followed by the suffix."""
    return ", ".join(f"`{name}`{suffix}" for name in names)
