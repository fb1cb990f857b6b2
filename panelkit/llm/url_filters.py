"""Allow or block pages with URL filter lists, using an inverted index on each rule's rarest literal token.

Rules are matched against the page's address: its lowercased host, path and query. The syntax follows common
content-blocking lists:

    ||example.net/en/    the host or any subdomain, with this path prefix
    |www.                anchors to the start of the host; a trailing | anchors to the end of the address
    /ads/*.gif^          matches anywhere; * is a wildcard, and ^ matches a separator or the end
    @@||example.org^     an allow rule; all other rules block
    ! ...                a comment

A token is a run of ASCII letters and digits. An address can match a rule only if it contains all of the rule's complete
tokens. Each rule is indexed by the token that occurs in the fewest addresses, and its regex is evaluated only on those
addresses. Rules and addresses are both DataFrames, so either can be arbitrarily large.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.frames import nest_columns, unnest_columns
from panelkit.llm.words import lower_ascii, sanitize_text
from panelkit.operators.joins import look_up
from panelkit.runtime import broadcast_if_small, materialize, get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
_WHOLE_TOKEN_PATTERN = "(?<=[^A-Za-z0-9*])[A-Za-z0-9]++(?=[^A-Za-z0-9*])"
# Added to every address. Rules with no complete token are indexed under it.
_CATCH_ALL_TOKEN = ""


def parse_rules(lines: DataFrame) -> DataFrame:
    """Parse and deduplicate the rules in the ``value`` column, skipping null, blank and comment lines.

    Returns the columns ``rule`` (the pattern without anchors), ``verdict``, ``regex`` and ``tokens`` (complete tokens).
    """
    line = F.regexp_replace(sanitize_text("value"), r"\A\s+|\s+\z", "")
    pattern = F.col("pattern")
    rule_name = F.col("rule")
    verdict = F.when(line.startswith("@@"), ALLOW).otherwise(BLOCK).alias("verdict")
    rules = lines.where(~line.startswith("!")).select(
        F.regexp_replace(line, r"\A@@", "").alias("pattern"), verdict
    )
    rules = (
        rules.distinct()
        .withColumn("rule", F.regexp_replace(pattern, r"\A\|\|?|\|\z", ""))
        .where(rule_name != "")
    )

    # Wrap the text between wildcards in atomic groups to prevent catastrophic backtracking.
    prefix = (
        F.when(pattern.startswith("||"), r"(?:[^/?]*?\.)??")
        .when(pattern.startswith("|"), "")
        .otherwise(".*?")
    )
    body = F.regexp_replace(rule_name, r"[\p{Punct}&&[^*^]]", r"\\$0")
    body = F.replace(
        F.replace(body, F.lit("^"), F.lit(r"(?:[^\w.%-]|\z)")),
        F.lit("*"),
        F.lit(")(?>.*?"),
    )
    regex = F.concat(
        F.lit(r"(?s)\A(?>"),
        prefix,
        body,
        F.when(pattern.endswith("|"), r"\z)").otherwise(")"),
    )
    return rules.select(
        "rule",
        "verdict",
        regex.alias("regex"),
        _extract_tokens(pattern, _WHOLE_TOKEN_PATTERN).alias("tokens"),
    )


def _extract_tokens(text: Column | str, token: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(token), F.lit(0)))


def _index_by_rarest_token(rules: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Assign each rule its ``token`` that occurs in the fewest addresses, preferring the longest on ties."""
    rule_tokens = rules.select(
        "rule", "verdict", "regex", F.explode_outer("tokens").alias("token")
    )
    rule_tokens = look_up(
        rule_tokens.fillna({"token": _CATCH_ALL_TOKEN}), frequencies, "token", "regex"
    ).fillna({"count": 0})
    rarest_token = F.min_by(
        "token", F.struct("count", -F.length("token"), "token")
    ).alias("token")
    return rule_tokens.groupBy("rule", "verdict", "regex").agg(rarest_token)


def find_candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each distinct ``address`` with every rule indexed under one of its tokens."""
    address_tokens = F.array_append(
        _extract_tokens("address", _TOKEN_PATTERN), _CATCH_ALL_TOKEN
    )
    probes = addresses.select("address", F.explode(address_tokens).alias("token"))
    frequencies = materialize(probes.groupBy("token").count())
    num_partitions = get_shuffle_partitions(addresses.sparkSession)
    # Salt tokens that exceed the average partition size to avoid skew. There are fewer such hot keys than partitions.
    rows_per_partition = (
        frequencies.agg(F.sum("count")).first()[0] or 0
    ) / num_partitions
    is_hot = F.col("token").isin(
        [
            row["token"]
            for row in frequencies.where(F.col("count") > rows_per_partition).collect()
        ]
    )
    num_salts = F.when(is_hot, num_partitions).otherwise(1)
    index = _index_by_rarest_token(rules, frequencies).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return probes.withColumn("salt", F.pmod(F.hash("address"), num_salts)).join(
        broadcast_if_small(index), ["token", "salt"]
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to rows with ``page_id`` and ``url``.

    ``rules`` is the output of ``parse_rules``. The longest matching rule takes precedence; ties go to blocking rules,
    then to the first by name. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path continues to
    the next ``?`` or ``#``. A URL that is null, empty or missing ``://`` has an empty host and path. URLs are never
    truncated, and addresses are deduplicated before matching. All rows are preserved, including those with null or
    duplicate ids, and empty input gives empty output. Existing columns are kept unless they share a name with one of
    the four output columns.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW} or {BLOCK}")
    host, path, query = (
        F.regexp_extract(sanitize_text("url"), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    parsed = pages.select(
        nest_columns(pages),
        lower_ascii(host).alias("host"),
        path.alias("path"),
        query.alias("query"),
    )
    parsed = parsed.withColumn("address", F.concat("host", "path", "query"))
    matches = find_candidate_rules(
        materialize(parsed.select("address").distinct()), rules
    ).where(F.rlike("address", "regex"))
    precedence = F.struct(
        -F.length("rule"), F.col("verdict") != BLOCK, "rule", "verdict"
    )
    best_matches = matches.groupBy("address").agg(F.min(precedence).alias("best"))
    classified = look_up(
        parsed,
        best_matches.select("address", "best.rule", "best.verdict"),
        "address",
        "row.page_id",
    )
    return unnest_columns(
        classified.fillna({"verdict": default}), "host", "path", "rule", "verdict"
    )


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, with only their original columns."""
    classified = classify_urls(
        pages.select("page_id", "url", nest_columns(pages)), rules, default
    )
    return unnest_columns(classified.where(F.col("verdict") == ALLOW))
