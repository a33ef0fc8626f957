"""Allow or block URLs by host and path rules, using an equi-join instead of testing every rule.

Each URL is expanded into the expressions a matching rule could have: a host suffix plus a path prefix,
limited to the depths and lengths that occur in the rules. The join key is a prefix of each expression's
SHA-256 digest. Candidates are verified against the full digest, and the longest matching rule wins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.functions.numeric import text
from tillguard.llm.corpus import ascii_lower, sql_literal, repeat_rows
from tillguard.operators.joins import join_lookup
from tillguard.runtime import collect_bounded

RULE_SCHEMA = "host string, path string, verdict string"

# Limit on distinct (host depth, path length) pairs. Real rule lists have a few thousand, regardless of size.
MAX_SHAPES = 100_000
SHAPE_EXPRS = (
    "length(host) - length(replace(host, '.')) + 1 AS depth",
    "length(path) AS path_length",
)

URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return each row's ``page_id``, the ``host`` and ``path`` of its ``url``, the matched ``rule`` and ``verdict``.

    A rule has a ``host``, a ``path`` and a ``verdict`` of allow or block. It matches URLs on that host or its
    subdomains (ASCII case-insensitive) whose path starts with the rule's path. The longest rule wins, with ties
    going to the longer host and then to block. Rules with no host or any other verdict are ignored, and a null
    path matches all paths.

    If no rule matches, ``rule`` is null and the verdict is ``default``. This includes URLs that are null or lack
    ``://``, whose host and path are empty. URLs are not percent-decoded, and ports are not stripped.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    valid_rules = rules.filter("host != '' AND verdict IN ('allow', 'block')")
    valid_rules = valid_rules.selectExpr(
        f"{ascii_lower('host')} AS host", "coalesce(path, '') AS path", "verdict"
    )
    shapes = collect_bounded(
        valid_rules.selectExpr(*SHAPE_EXPRS).distinct(), MAX_SHAPES, "shapes of rules"
    ).to_pylist()

    rank_sql = """named_struct(
        'length', length(host || path), 'host_length', length(host), 'verdict', verdict, 'rule', host || path)"""
    rules_by_prefix = (
        valid_rules.groupBy(F.expr(f"{_url_hash_sql('host', 'path')} AS digest"))
        .agg(F.expr(f"max({rank_sql}) AS rank"))
        .groupBy(F.expr(f"substr(digest, 1, {prefix_bytes}) AS prefix"))
        .agg(F.expr("collect_list(struct(digest, rank)) AS candidates"))
    )

    host, path = (
        f"coalesce(regexp_extract(url, {text(URL_PARTS_PATTERN)}, {group}), '')"
        for group in (1, 2)
    )
    applicable_shapes_sql = f"""filter({sql_literal(shapes, "array<struct<depth int, path_length int>>")},
        shape -> shape.depth <= depth AND shape.path_length <= path_length)"""
    digest_sql = _url_hash_sql(
        "substring_index(host, '.', -shape.depth)", "left(path, shape.path_length)"
    )
    expanded = (
        pages.selectExpr("page_id", f"{ascii_lower(host)} AS host", f"{path} AS path")
        .groupBy("page_id", "host", "path")
        .agg(F.expr("count(*) AS n_rows"), *map(F.expr, SHAPE_EXPRS))
        .selectExpr(
            "*",
            f"explode_outer(transform({applicable_shapes_sql}, shape -> {digest_sql})) AS digest",
        )
        .selectExpr("*", f"substr(digest, 1, {prefix_bytes}) AS prefix")
    )
    best_matches = (
        join_lookup(expanded, rules_by_prefix, ["prefix"], "page_id, host, path")
        .groupBy("page_id", "host", "path", "n_rows")
        .agg(
            F.expr(
                "max(get(filter(candidates, candidate -> candidate.digest = digest), 0).rank) AS winner"
            )
        )
    )
    return repeat_rows(best_matches, "n_rows").selectExpr(
        "page_id",
        "host",
        "path",
        "winner.rule",
        f"coalesce(winner.verdict, {text(default)}) AS verdict",
    )


def _url_hash_sql(host: str, path: str) -> str:
    """Return SQL for the SHA-256 of the host and path joined by ``?``, which cannot occur in either part of a URL."""
    return f"unhex(sha2(concat({host}, '?', {path}), 256))"
