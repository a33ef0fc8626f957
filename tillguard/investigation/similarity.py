"""Exact top-N similarity search over reviewed cases, without an all-pairs comparison.

Similarity is the mean of three terms: the Jaccard index of the rules that fired, whether the merchant
matches, and the ratio of the smaller amount to the larger. Candidates are grouped into pools in which the first
two terms are constant: one per rule set, plus one per rule set and merchant. Within a pool only the
nearest amounts can be top matches, so each case probes a few neighbours in 16 sorted pools.

For an extreme amount, a wide range of amounts can tie after rounding, and ties are broken by lowest id. Such a
case traverses a range tree over the sorted pool, in which each node stores its amount range and lowest ids.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.investigation.risk import RULES
from tillguard.operators.folds import Sum
from tillguard.operators.joins import join_lookup
from tillguard.operators.ordering import HotKeyBlocks
from tillguard.runtime import (
    materialize_slices,
    build_slice_predicates,
    materialize,
    estimate_num_tasks,
)

N_SIMILAR = 5

# Similarities are compared after rounding to 12 decimals.
RESOLUTION = 1e-12

# A zero amount is equally dissimilar to every positive amount, so zero-amount cases probe separate pools.
POOL_KEYS = ["pool_rules", "same_merchant", "pool_merchant", "for_zero"]

# The case and pool columns needed to compute a candidate's similarity.
QUERY_COLUMNS = ("case_id", "rules", "level", "pool_rules", "same_merchant")

SPANS_PER_PARENT = 128


def similar_cases(
    assessed_cases: DataFrame, feedback: DataFrame, n: int = N_SIMILAR
) -> DataFrame:
    """Return each case's top ``n`` matches among the other cases with feedback, breaking ties by lowest id."""
    rules_bitmask = " + ".join(
        f"{2**bit} * int({rule.column})" for bit, rule in enumerate(RULES)
    )
    cases = assessed_cases.selectExpr(
        "case_id",
        "merchant",
        f"{rules_bitmask} AS rules",
        "greatest(amount, 0D) + 0D AS level",
    )
    buckets = materialize(
        _build_amount_buckets(
            cases.join(feedback.select("case_id").distinct(), "case_id"), n
        )
    )
    probes = _expand_merchant_scopes(cases).selectExpr(
        "*",
        "level = 0 AS for_zero",
        f"explode(sequence(0, {2 ** len(RULES) - 1})) AS pool_rules",
    )
    combined_df = probes.drop("merchant").unionByName(buckets, allowMissingColumns=True)
    sort_keys = ["level", "int(members IS NULL)", "xxhash64(case_id)"]
    indexed_df = materialize(
        HotKeyBlocks.plan(combined_df, POOL_KEYS, sort_keys).scan(
            combined_df, before={"gap": Sum("int(members IS NOT NULL)")}
        )
    )

    indexed_probes = indexed_df.filter("members IS NULL").drop("members")
    slice_predicates = build_slice_predicates(
        "case_id", n_probes := indexed_probes.count()
    )
    # Each task sorts the candidates from all buckets neighbouring its probes, so size tasks by that fan-out.
    n_tasks = estimate_num_tasks(
        indexed_probes.sparkSession, n_probes * 2 * (n + 1) // len(slice_predicates)
    )
    joined_df = join_lookup(
        indexed_probes,
        _neighbouring_buckets(indexed_df, n),
        [*POOL_KEYS, "gap"],
        "case_id",
        "inner",
        n_tasks=n_tasks,
    )

    may_tie = " OR ".join(
        f"{_amount_ratio('level', f'last_{side}')} - {_amount_ratio('level', f'next_{side}')} < {4 * RESOLUTION}D"
        for side in ("below", "above")
    )
    nearest_candidates = joined_df.filter(f"({may_tie}) IS NOT TRUE").selectExpr(
        *QUERY_COLUMNS, "inline(rungs)"
    )
    cutoff_expr = f"greatest({_quantize_similarity(_similarity('last_below'))}, {_quantize_similarity(_similarity('last_above'))}) AS bar"
    tied_probes = materialize(
        joined_df.filter(may_tie).selectExpr(
            "case_id", "rules", "level", *POOL_KEYS, cutoff_expr
        )
    )
    tied_candidate_dfs = (
        []
        if tied_probes.isEmpty()
        else _tied_ranges(tied_probes, indexed_df.filter("members IS NOT NULL"), n)
    )
    candidates = reduce(DataFrame.unionByName, tied_candidate_dfs, nearest_candidates)
    if len(slice_predicates) == 1:
        return _best_matches(candidates, n)
    return materialize_slices(
        indexed_probes.sparkSession,
        slice_predicates,
        lambda predicate: _best_matches(candidates.filter(predicate), n),
    )


def _expand_merchant_scopes(cases: DataFrame) -> DataFrame:
    return cases.selectExpr(
        "*", "stack(2, false, '', true, merchant) AS (same_merchant, pool_merchant)"
    )


def _build_amount_buckets(reviewed_cases: DataFrame, n: int) -> DataFrame:
    """Build one bucket per pool and amount, with its n + 1 lowest ids as ``members``; higher ids lose every tie-break."""
    return (
        _expand_merchant_scopes(reviewed_cases)
        .selectExpr(
            "case_id",
            "rules AS pool_rules",
            "same_merchant",
            "pool_merchant",
            "stack(2, false, level, true, sign(level)) AS (for_zero, level)",
        )
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {', '.join(POOL_KEYS)}, level ORDER BY case_id) AS place",
        )
        .filter(f"place <= {n + 1}")
        .groupBy(*POOL_KEYS, "level")
        .agg(F.expr("collect_list(case_id) AS members"))
    )


def _neighbouring_buckets(indexed_df: DataFrame, n: int) -> DataFrame:
    """Collect the n + 1 buckets on either side of each insertion point (``gap``) in a pool, and the boundary amounts.

    ``step`` is a bucket's offset from the insertion point. Out-of-range insertion points match no case and are omitted.
    """
    boundary_offsets = {
        "next_below": -n - 2,
        "last_below": -n - 1,
        "last_above": n,
        "next_above": n + 1,
    }
    bucket_struct = "named_struct('rung_level', level, 'members', members)"
    return (
        indexed_df.filter("members IS NOT NULL")
        .selectExpr("*", f"explode(sequence({-n - 2}L, least({n + 1}, gap))) AS step")
        .groupBy(*POOL_KEYS, F.expr("gap - step AS gap"))
        .agg(
            F.expr(
                f"collect_list({bucket_struct}) FILTER (WHERE step BETWEEN {-n - 1} AND {n}) AS rungs"
            ),
            *(
                F.expr(f"max(IF(step = {offset}, level, NULL)) AS {name}")
                for name, offset in boundary_offsets.items()
            ),
            F.expr("max(step) >= -1 AS touches_a_rung"),
        )
        .filter("touches_a_rung")
        .drop("touches_a_rung")
    )


def _build_range_tree(buckets: DataFrame, n: int) -> list[DataFrame]:
    """Build a range tree over the buckets, as one DataFrame per tree level, root first.

    Each node (``span``) lists its ``children`` with their amount ranges and n + 1 lowest ids.
    """
    lowest_ids_expr = "transform(members, member -> named_struct('members', array(member), 'rung_level', level)) AS firsts"
    nodes = buckets.selectExpr(
        *POOL_KEYS, "gap AS span", "level AS low", "level AS high", lowest_ids_expr
    )
    max_bucket_index = buckets.agg(F.max("gap")).first()[0]
    tree_levels = []
    while not tree_levels or SPANS_PER_PARENT ** len(tree_levels) <= max_bucket_index:
        nodes_by_parent = nodes.groupBy(
            *POOL_KEYS, F.expr(f"span div {SPANS_PER_PARENT} AS parent")
        )
        tree_level = nodes_by_parent.agg(
            F.expr("collect_list(struct(span, low, high, firsts)) AS children")
        )
        tree_levels.insert(0, tree_level.withColumnRenamed("parent", "span"))
        nodes = tree_levels[0].selectExpr(
            *POOL_KEYS,
            "span",
            "array_min(children.low) AS low",
            "array_max(children.high) AS high",
            f"slice(sort_array(flatten(children.firsts)), 1, {n + 1}) AS firsts",
        )
    return tree_levels


def _tied_ranges(tied_probes: DataFrame, buckets: DataFrame, n: int) -> list[DataFrame]:
    """Return the lowest ids of the widest tree nodes whose similarity is constant and meets a case's cutoff (``bar``).

    Only the few buckets nearest a case exceed its cutoff, so only a few nodes per tree level are expanded.
    """
    max_similarity = _quantize_similarity(
        _similarity("greatest(low, least(high, level))")
    )
    min_similarity = f"least({_quantize_similarity(_similarity('low'))}, {_quantize_similarity(_similarity('high'))})"
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(QUERY_COLUMNS)} ORDER BY {max_similarity} DESC, members) AS place"
    frontier = tied_probes.selectExpr("*", "0L AS span")
    candidate_dfs = []
    for tree_level in _build_range_tree(buckets, n):
        nodes = join_lookup(
            frontier, tree_level, [*POOL_KEYS, "span"], "case_id", "inner"
        ).selectExpr(*tied_probes.columns, "inline(children)")
        nodes = materialize(
            nodes.filter(f"{max_similarity} >= bar").selectExpr(
                "*", f"{max_similarity} = {min_similarity} AS is_even"
            )
        )
        ranked_members = (
            nodes.filter("is_even")
            .selectExpr("*", "inline(firsts)")
            .selectExpr("*", rank_expr)
        )
        candidate_dfs.append(
            ranked_members.filter(f"place <= {n + 1}").select(
                *QUERY_COLUMNS, "rung_level", "members"
            )
        )
        frontier = nodes.filter("NOT is_even").select(*tied_probes.columns, "span")
    return candidate_dfs


def _best_matches(candidates: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` candidates per case. A same-merchant match may appear twice; its higher similarity is kept."""
    order_by = f"{_quantize_similarity('similarity')} DESC, similar_case_id"
    rank_expr = (
        f"row_number() OVER (PARTITION BY case_id ORDER BY {order_by}) AS match_rank"
    )
    similarity = _similarity("rung_level")
    return (
        candidates.selectExpr(
            "case_id",
            f"{similarity} AS similarity",
            "explode(members) AS similar_case_id",
        )
        .filter("similar_case_id != case_id")
        .selectExpr("*", rank_expr)
        .filter(f"match_rank <= {2 * n}")
        .groupBy("case_id", "similar_case_id")
        .agg(F.expr("max(similarity) AS similarity"))
        .selectExpr("case_id", rank_expr, "similar_case_id", "similarity")
        .filter(f"match_rank <= {n}")
    )


def _similarity(candidate_amount: str) -> str:
    """Return SQL for the similarity between a case and a pool member with the given amount."""
    rules_jaccard = "coalesce(try_divide(bit_count(rules & pool_rules), bit_count(rules | pool_rules)), 1D)"
    return f"({rules_jaccard} + int(same_merchant) + {_amount_ratio('level', candidate_amount)}) / 3"


def _quantize_similarity(similarity: str) -> str:
    return f"rint(({similarity}) * {1 / RESOLUTION}D)"


def _amount_ratio(left: str, right: str) -> str:
    """Return SQL for the ratio of the smaller amount to the larger: 1 if they are equal, null if either is null."""
    return f"""CASE WHEN {left} = {right} THEN 1D
                    WHEN {left} < {right} THEN {left} / {right} ELSE try_divide({right}, {left}) END"""
