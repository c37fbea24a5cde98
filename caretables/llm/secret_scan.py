"""Credential detection in text, using fixed regex patterns and a compression-based novelty score.

The patterns match assignments to well-known names, cloud access keys and long hexadecimal strings.
In addition, any sufficiently long string shortly after a sensitive keyword is a candidate. Its novelty is
the number of bytes per character that it adds to the Zstandard-compressed size of the surrounding text,
using a dictionary of common identifiers. Names, paths and placeholders consist of substrings the
compressor has already seen, so they score low. Random keys add about a byte per character and are reported.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from caretables.llm.spans import replace_spans

# Secret kind -> (regex, capture group to check, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
NOVEL = "novel"

# Matches keywords that often precede a credential, and the prefix before the password in a URL.
_SENSITIVE_CONTEXT_PATTERN = r"(?i)pass(word|wd|phrase)|pwd|secret|token|key|auth|bearer|credential|signature|cookie|://[^\s:/@]{1,64}:"

# Words commonly used in identifiers and placeholders in source code and configuration.
COMMON_IDENTIFIERS = """
    access account address admin application authentication authorization bearer callback certificate changeme
    client config configuration connection context controller credentials database default description development
    dummy encrypted endpoint environment example expiration factory generate handler header here identifier insert
    localhost manager message parameter password placeholder private production provider public redacted refresh
    replace request resource response sample secret server service session settings signature storage string test
    token user username validate value variable version your 0123456789 1234567890 abcdefghijklmnopqrstuvwxyz
""".split()

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "novelty": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class ScanConfig:
    """Configuration for novelty-based secret detection.

    A candidate has at least ``min_length`` characters, mixes letters with digits or internal capitals, and
    starts within ``reach`` characters after a sensitive keyword on the same line. It is reported if it adds at
    least ``min_novelty`` bytes per character when compressed with ``context`` characters on either side.
    ``identifiers`` extend the compression dictionary; ``find_frequent_identifiers`` extracts them from a corpus.
    """

    identifiers: Sequence[str] = ()
    min_length: int = 12
    reach: int = 24
    context: int = 512
    min_novelty: float = 0.7


def find_frequent_identifiers(docs_df: DataFrame, limit: int = 2000) -> list[str]:
    """Return the top ``limit`` snake_case or camelCase identifiers by document frequency (minimum three documents).

    Identifiers cannot contain digits or single-letter parts, so a widely copied leaked key is not mistaken for one.
    """
    identifier_pattern = r"(?<!\w)(?:[a-z]{2,20}+(?:[_A-Z][a-z]{2,20}+){1,6}|[A-Z]{2,20}+(?:_[A-Z]{2,20}+){1,6})(?!\w)"
    identifiers_df = docs_df.select(
        F.explode(
            F.array_distinct(F.regexp_extract_all("text", F.lit(identifier_pattern), 0))
        ).alias("name")
    )
    frequent_df = (
        identifiers_df.groupBy("name")
        .count()
        .where("count >= 3")
        .orderBy(F.desc("count"), "name")
        .limit(limit)
    )
    return [row.name for row in frequent_df.collect()]


def find_secret_spans(text: Column | str, config: ScanConfig = ScanConfig()) -> Column:
    """Return a text's secrets as (``kind``, ``start``, ``end``, ``novelty``), sorted by start, then declared kind order.

    A pattern's span covers its full match, and spans of different kinds may overlap. A novel span is added
    only if pattern matches do not fully cover it. Every span has a novelty score to help with ranking.
    """

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Scanner(config).scan, batches)

    return scan_batches(F.make_valid_utf8(text))


def find_secrets(docs_df: DataFrame, config: ScanConfig = ScanConfig()) -> DataFrame:
    """Scan each row's full ``text`` and return its ``doc_id`` and secret ``spans``, one row per input row.

    Null or empty text has no spans. Rows are scanned independently, so null ids and duplicate rows need no
    special handling. Other columns are ignored; empty input produces empty output.
    """
    return docs_df.select("doc_id", find_secret_spans("text", config).alias("spans"))


def redact_secrets(
    docs_df: DataFrame, config: ScanConfig = ScanConfig(), mask: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, preserving all rows and columns. Null text stays null."""
    return docs_df.withColumn(
        "text", replace_spans("text", find_secret_spans("text", config), mask)
    )


class _Scanner:
    """Per-task scanner that holds the compiled patterns and a compressor with its dictionary preloaded."""

    def __init__(self, config: ScanConfig):
        self._settings = config
        self._sensitive = re.compile(_SENSITIVE_CONTEXT_PATTERN, re.ASCII)
        self._string = re.compile(r"[A-Za-z0-9+/_.!#$%*~-]*[A-Za-z0-9+/]=*")
        self._mixed = re.compile(r"[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]")
        case_variants = [
            convert_case(word)
            for convert_case in (str.upper, str.title, str.lower)
            for word in COMMON_IDENTIFIERS
        ]
        content = "_".join([*reversed(config.identifiers), *case_variants]).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=19)
        self._compressor = zstandard.ZstdCompressor(
            level=19, dict_data=dictionary, write_content_size=False
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's secret spans, prefiltering in Arrow so that only the few matching texts reach Python."""
        prefilter_pattern = "|".join(
            f"(?:{pattern})"
            for pattern in (
                _SENSITIVE_CONTEXT_PATTERN,
                *(rule[0] for rule in PATTERNS.values()),
            )
        )
        spans = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter_pattern)
        ).to_pylist():
            spans[row] = self._spans(texts[row].as_py())
        return pa.array(spans, _SPANS_TYPE)

    def _spans(self, text: str) -> list[tuple[str, int, int, float]]:
        spans, covered = [], bytearray(len(text))
        for kind, (pattern, group, min_length) in PATTERNS.items():
            for match in re.finditer(pattern, text, re.ASCII):
                if len(match[group]) >= min_length:
                    spans.append(
                        (kind, *match.span(), self._novelty(text, *match.span(group)))
                    )
                    covered[match.start() : match.end()] = b"\1" * len(match[0])
        for start, end in self._candidates(text):
            if (
                0 in covered[start:end]
                and (novelty := self._novelty(text, start, end))
                >= self._settings.min_novelty
            ):
                spans.append((NOVEL, start, end, novelty))
        return sorted(spans, key=lambda span: span[1])

    def _candidates(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield candidate spans after each sensitive keyword, skipping the identifier that contains the keyword."""
        cursor = 0
        for keyword in self._sensitive.finditer(text):
            identifier = (
                None
                if keyword[0].endswith(":") or keyword.end() <= cursor
                else self._string.match(text, keyword.start())
            )
            cursor = max(cursor, identifier.end() if identifier else keyword.end())
            search_end = cursor + len(
                text[cursor : cursor + self._settings.reach].partition("\n")[0]
            )
            while prefix_match := self._string.search(text, cursor, search_end):
                candidate = self._string.match(text, prefix_match.start())
                cursor = candidate.end()
                if len(
                    candidate[0]
                ) >= self._settings.min_length and self._mixed.search(candidate[0]):
                    yield candidate.span()

    def _novelty(self, text: str, start: int, end: int) -> float:
        """Score a candidate's novelty. Its copies are removed from the context so a repeated secret is not missed."""
        candidate = text[start:end]
        context_size = self._settings.context
        context = (
            text[end : end + context_size] + text[max(0, start - context_size) : start]
        ).replace(candidate, "")
        baseline_size, combined_size = (
            len(self._compressor.compress(part.encode()))
            for part in (context, context + candidate)
        )
        return (combined_size - baseline_size) / len(candidate)
