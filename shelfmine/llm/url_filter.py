"""URL allowlist and blocklist filtering using Safe Browsing-style hash prefix lookups.

Each URL is expanded into every "host suffix + path prefix" expression a rule could match. Expressions are joined to
the rules on a SHA-256 prefix and verified against the full digest, and the longest matching rule is applied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmine.llm.rows import wrap_input_row, unwrap_input_row
from shelfmine.operators.skew import is_broadcastable, salted_join
from shelfmine.workspace import stage

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and its ``verdict`` to ``page_id, url`` rows.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path runs from there to the next ``?`` or ``#``. ``rules`` has columns ``host, path, verdict`` and can be any
    size. A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule
    takes precedence; ties prefer block rules, then the longer host. If no rule matches, ``rule`` is null and the
    verdict is ``default``.

    A URL that is null or lacks ``://`` gets an empty host and path and matches no rule. Regardless of length, a URL
    expands to at most one expression per rule shape (host label count, path length). Duplicate rows are preserved,
    and empty input produces empty output. Existing columns with these four names are overwritten. Rules without a
    host or verdict are ignored, and a null rule path matches all paths.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 32:
        raise ValueError(
            f"The default must be one of {VERDICTS}, and a hash prefix 1 to 32 bytes long."
        )
    rules = _validate_rules(rules)
    shapes = rules.agg(
        F.collect_set(F.struct(F.size(F.split("host", r"\.")), F.length("path")))
    ).first()[0]
    max_path_len = max((path_len for _, path_len in shapes), default=0)

    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    parsed = wrap_input_row(
        pages, page_id=F.col("page_id"), host=_ascii_lower(host), path=path
    )
    # No rule path is longer than this, so URLs with the same host and truncated path are evaluated only once.
    parsed = parsed.withColumn("head", F.substring("path", 1, max_path_len))
    expressions = _add_digests(
        _expand_url_expressions(parsed.select("host", "head").distinct(), shapes),
        prefix_bytes,
    )

    hashed_rules = _add_digests(
        rules.withColumn("expression", F.concat("host", "path")), prefix_bytes
    )
    precedence = F.struct(
        F.length("expression").alias("chars"),
        "verdict",
        F.length("host").alias("host_chars"),
        F.col("expression").alias("rule"),
        "digest",
    )
    rules_by_prefix = hashed_rules.groupBy("prefix").agg(
        F.collect_set(precedence).alias("candidates")
    )
    prefix_matches = _look_up(
        expressions, rules_by_prefix, ["prefix"], ["host", "head"], "inner"
    )
    verified_rule = F.array_max(
        F.filter("candidates", lambda rule: rule.digest == F.col("digest"))
    )
    best_matches = prefix_matches.groupBy("host", "head").agg(
        F.max(verified_rule).alias("winner")
    )

    verdicts = best_matches.select("host", "head", "winner.rule", "winner.verdict")
    classified = _look_up(parsed, verdicts, ["host", "head"], ["page_id"], "left")
    return unwrap_input_row(
        classified.fillna(default, ["verdict"]), ["host", "path", "rule", "verdict"]
    )


def _validate_rules(rules: DataFrame) -> DataFrame:
    normalized = rules.filter((F.col("host") != "") & F.isnotnull("verdict")).select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    is_valid = (
        F.col("verdict").isin(*VERDICTS)
        & ~F.col("host").contains("/")
        & F.substring("path", 1, 1).isin("", "/")
    )
    if invalid := normalized.filter(~is_valid).first():
        raise ValueError(
            f"A rule needs a bare host, a path from '/' and a verdict of {VERDICTS}: {invalid.asDict()}"
        )
    return normalized


def _expand_url_expressions(
    urls: DataFrame, shapes: list[tuple[int, int]]
) -> DataFrame:
    """Generate an ``expression`` for each rule shape (host label count, path length) the URL is long enough for."""
    exploded = urls.withColumn(
        "shape",
        F.explode(F.lit([list(shape) for shape in shapes]).cast("array<array<int>>")),
    )
    n_labels = F.col("shape")[0]
    path_len = F.col("shape")[1]
    host_labels = F.split("host", r"\.")
    expression = F.concat(
        F.array_join(F.slice(host_labels, -n_labels, n_labels), "."),
        F.left("head", path_len),
    )
    applicable = exploded.filter(
        (F.size(host_labels) >= n_labels) & (F.length("head") >= path_len)
    )
    return applicable.select("host", "head", expression.alias("expression"))


def _add_digests(df: DataFrame, prefix_bytes: int) -> DataFrame:
    hashed = df.withColumn("digest", F.sha2("expression", 256))
    return hashed.withColumn("prefix", F.substring("digest", 1, 2 * prefix_bytes))


def _look_up(
    df: DataFrame, lookup: DataFrame, on: list[str], salt_cols: list[str], how: str
) -> DataFrame:
    """Join to a lookup table with unique keys. Broadcast it if its measured size allows; otherwise salt hot keys."""
    staged = stage(lookup.hint("rebalance"))
    if is_broadcastable(staged):
        return df.join(F.broadcast(staged), on, how)
    # Hot keys need salting even when they are missing from the lookup table.
    key_counts = df.groupBy(*on).agg(F.count("*").alias("n_rows"))
    lookup_with_counts = key_counts.join(
        staged.withColumn("listed", F.lit(True)), on, "left"
    )
    joined = salted_join(df, stage(lookup_with_counts), on, salt_cols, size="n_rows")
    return (joined if how == "left" else joined.filter("listed")).drop(
        "n_rows", "listed"
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
