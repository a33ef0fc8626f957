"""Test the hash-prefix join against brute-force rule matching. All URLs are synthetic."""

import random

import pytest

from tests.support import to_pandas
from tillguard.llm.url_filters import RULE_SCHEMA, apply_url_rules
from tillguard.runtime import create_local_df


def make_pages_df(spark, urls):
    return create_local_df(spark, enumerate(urls), "page_id long, url string")


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_prefix_collisions_and_host_skew_do_not_change_verdicts(
    spark, small_limits, prefix_bytes
):
    rng = random.Random(5)

    def make_url_parts(max_length: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "test"], k=rng.randint(1, max_length))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, max_length)))

    rules = [(*make_url_parts(3), rng.choice(["allow", "block"])) for _ in range(400)]
    url_parts = [*(make_url_parts(5) for _ in range(600)), *[("hot.test", "/x")] * 900]
    pages_df = make_pages_df(
        spark, (f"https://{host.upper()}{path}?q=/x" for host, path in url_parts)
    )
    result = to_pandas(
        apply_url_rules(
            pages_df, create_local_df(spark, rules, RULE_SCHEMA), "block", prefix_bytes
        ),
        "page_id",
    )
    for (host, path), row in zip(url_parts, result.itertuples(), strict=True):
        matching_rules = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        assert (row.verdict, row.rule) == max(matching_rules, default=("block", None))[
            -2:
        ]


def test_handles_malformed_rules_and_empty_rule_set(spark):
    rules = [
        ("A.Test", None, "block"),
        (None, "/", "block"),
        ("", "/", "block"),
        ("b.test", "/", "maybe"),
    ]
    pages_df = make_pages_df(spark, ["http://a.test", "http://b.test/", "file:///x"])
    result = to_pandas(
        apply_url_rules(pages_df, create_local_df(spark, rules, RULE_SCHEMA)), "page_id"
    )
    assert result.rule.tolist() == ["a.test", None, None]
    assert (
        to_pandas(
            apply_url_rules(pages_df, create_local_df(spark, [], RULE_SCHEMA))
        ).verdict.tolist()
        == ["allow"] * 3
    )
