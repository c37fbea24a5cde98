"""URL allow and block rules, implemented with only built-in Spark functions.

A rule is a ``host/path`` pattern. It matches URLs on that host or its subdomains whose path starts with
the rule's path. In either part, ``*`` matches any characters and ``^`` matches a token boundary, where a
token is a sequence of ASCII letters and digits. Host matching is ASCII case-insensitive.

Each rule is indexed by one token that every matching URL must contain in full, choosing the least frequent
among the URLs. URLs are joined to the index on their tokens, and only the regexes of these candidate rules
are evaluated. The cost per URL is therefore nearly independent of the number of rules.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretables.llm.frames import repeat_rows
from caretables.sources.scratch import stage_df

# Host keywords that indicate gambling, pornography, drug spam or advertising.
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_TOKEN_CHARS = "A-Za-z0-9"

# Added to every URL's tokens as the join key for rules without a complete literal token.
_WILDCARD_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, int]]
) -> DataFrame:
    """Create a small DataFrame from (``verdict``, ``rule``, ``priority``) tuples. Read long lists from files instead."""
    rows = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    return spark.range(0, 1, 1, 1).select(
        F.inline(rows.cast("array<struct<verdict:string,rule:string,priority:int>>"))
    )


def build_unwanted_host_rules(priority: int = 0) -> list[tuple[str, str, int]]:
    """Build rules that block any host containing one of the ``UNWANTED_HOST_WORDS`` as a complete token."""
    return [("block", f"*^{word}^*", priority) for word in UNWANTED_HOST_WORDS]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Match each page (``page_id``, ``url``) against the rules (``rule``, ``verdict``, ``priority``).

    Returns one row per input row: ``page_id``, ``url``, ``host``, ``path``, and the ``rule``,
    ``priority`` and ``verdict`` that apply. Matching rules are ranked by highest priority, then longest
    pattern, then ``block`` over ``allow``. If none matches, the rule is null and the verdict is ``default``.

    A null URL or one without ``://`` has an empty host and path. Duplicate rows get the same result.
    Rules with a null pattern or verdict are skipped, and a null priority ranks lowest. Other columns are
    ignored, and empty input yields empty output.
    """
    # The null sentinel token never joins to a rule, so it preserves and counts each input row in the aggregation.
    url_tokens = (
        _parse_urls(pages)
        .withColumn("token", F.explode(F.array_append("tokens", F.lit(None))))
        .drop("tokens")
    )
    candidates = url_tokens.join(index_rules(rules, url_tokens), "token", "left")
    matches = candidates.filter(
        F.isnull("token") | F.rlike(F.concat("host", "path"), "expression")
    )
    best_matches = matches.groupBy("page_id", "url", "host", "path").agg(
        F.max("ruling").alias("best"), F.count_if(F.isnull("token")).alias("rows")
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return repeat_rows(best_matches, "rows").select(
        "page_id", "url", "host", "path", "best.rule", "best.priority", verdict
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its rarest ``token``, along with its regex (``expression``) and sortable ``ruling`` struct.

    The index is materialised, so Spark can choose a broadcast or shuffle join based on its file size.
    """
    rule_tokens, _ = stage_df(_compile_rules(rules.dropna(subset=["rule", "verdict"])))
    matched_tokens = url_tokens.select("token").join(
        rule_tokens.select("token"), "token", "left_semi"
    )
    with_counts = rule_tokens.join(
        matched_tokens.groupBy("token").count(), "token", "left"
    ).fillna({"count": 0})
    rarest_token = F.min(
        F.struct(
            F.col("token") == _WILDCARD_TOKEN, "count", -F.length("token"), "token"
        )
    )["token"]
    return stage_df(
        with_counts.groupBy("ruling", "expression").agg(rarest_token.alias("token"))
    )[0]


def _parse_urls(pages: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", "url", _lower_ascii(host).alias("host"), path.alias("path")
    )
    return parsed.withColumn(
        "tokens", _extract_tokens(F.concat("host", "path"), f"[{_TOKEN_CHARS}]+")
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile rules to regexes, returning one row per rule and complete ``token``.

    Tokens next to a ``*`` or at the end of the path are excluded, as they may match only part of a URL token.
    """
    host = _lower_ascii(F.substring_index("rule", "/", 1))
    path = F.regexp_extract("rule", "(?s)/.*", 0)
    regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        F.lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, ".*"),
    )
    complete_tokens = _extract_tokens(
        F.concat(host, F.lit("/"), path),
        f"(?<![*{_TOKEN_CHARS}])[{_TOKEN_CHARS}]+(?=[^*{_TOKEN_CHARS}])",
    )
    precedence = F.struct(
        "priority", F.length("rule").alias("length"), "verdict", "rule"
    )
    return rules.select(
        precedence.alias("ruling"),
        regex.alias("expression"),
        F.explode(complete_tokens).alias("token"),
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    with_boundaries = F.replace(
        escaped, F.lit("^"), F.lit(f"(?:(?<![{_TOKEN_CHARS}])|(?![{_TOKEN_CHARS}]))")
    )
    return F.replace(with_boundaries, F.lit("*"), F.lit(wildcard_regex))


def _extract_tokens(text: Column, pattern: str) -> Column:
    return F.array_union(
        F.array(F.lit(_WILDCARD_TOKEN)), F.regexp_extract_all(text, F.lit(pattern), 0)
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
