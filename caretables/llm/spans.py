"""Text span utilities. ``start`` and ``end`` are 0-based code point offsets, and ``end`` is exclusive."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_spans(
    text: Column | str, spans: Column | str, replacement: str = ""
) -> Column:
    """Replace each span of the text with ``replacement``, merging overlapping or adjacent spans first."""

    def replace_in_text(value: str | None, text_spans: list[dict]) -> str | None:
        return (
            replacement.join(
                get_text_outside_spans(
                    value,
                    merge_spans((span["start"], span["end"]) for span in text_spans),
                )
            )
            if text_spans
            else value
        )

    @F.arrow_udf("string")
    def replace_in_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(replace_in_text, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return replace_in_batch(F.make_valid_utf8(text), spans)


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in ascending order."""
    result = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = result[-1][0], max(result[-1][1], end)
        else:
            result.append((start, end))
    return result


def get_text_outside_spans(text: str, spans: list[tuple[int, int]]) -> list[str]:
    """Return the substrings before, between and after the spans, which must already be merged by ``merge_spans``."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
