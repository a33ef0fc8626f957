"""Detect licence notices with ordered signature rules, in a single scan using SQL expressions.

A rule is only evaluated if the text contains its keyword, so most texts skip pattern matching entirely.
The rest are rewritten as ``<0>first<1>second...``, so that each match carries its word positions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillguard.llm.corpus import TEXT, ascii_lower, sql_literal, extract_words
from tillguard.llm.license_rules import SIGNATURES, Signature

# Digits, lower-case letters and all non-ASCII characters.
NOTICE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

RULES_TYPE = "array<struct<rule_no int, label string, priority int, keyword string, pattern string>>"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan each document for licence notices.

    Returns ``doc_id``, ``n_words``, ``detections``, ``suppressed``, ``labels`` and ``score`` for each input row.

    A detection holds its zero-based ``first_word`` and ``last_word`` and its signature's ``rule_no``, ``label`` and
    ``priority``. Overlapping detections are ranked by highest priority, then longest match, then earliest rule.
    A detection fully covered by higher-ranked ones is ``suppressed``, so "GNU Lesser General Public License" is not
    also reported as the GPL. ``labels`` holds the sorted labels of the remaining detections, and ``score`` is their
    highest priority divided by the maximum possible priority.

    Texts without notices, including null and empty ones, get empty arrays and a score of 0. Duplicate rows and null
    ids are preserved, other columns are ignored, and empty input returns no rows. Texts are never truncated.
    """
    keywords = sql_literal(
        sorted({signature.keyword for signature in signatures}), "array<string>"
    )
    rules = sql_literal(
        [_compile_signature(*indexed_rule) for indexed_rule in enumerate(signatures)],
        RULES_TYPE,
    )
    detection_expr = """named_struct(
        'first_word', bigint(substr(substring_index(hit, '>', 1), 2)),
        'last_word', bigint(substring_index(substring_index(hit, '<', -1), '>', 1)),
        'rule_no', rule.rule_no, 'label', rule.label, 'priority', rule.priority)"""
    sort_key_expr = """named_struct(
        'word', word, 'weakness', -hit.priority, 'shortness', hit.first_word - hit.last_word,
        'rule_no', hit.rule_no, 'hit_no', hit_no)"""
    column_exprs = {
        "words": extract_words(ascii_lower(TEXT), NOTICE_WORD_PATTERN),
        "present": f"array_intersect(words, {keywords})",
        "numbered": "IF(size(present) = 0, '', array_join(transform(words, (word, n) -> '<' || n || '>' || word), ''))",
        "hits": f"""IF(numbered = '', array(), sort_array(flatten(transform(
            filter({rules}, rule -> array_contains(present, rule.keyword)),
            rule -> transform(regexp_extract_all(numbered, rule.pattern, 0), hit -> {detection_expr})))))""",
        # Rank the hits that cover each word. A hit is kept if it ranks first for at least one word.
        "claims": f"""sort_array(flatten(transform(
            hits, (hit, hit_no) -> transform(sequence(hit.first_word, hit.last_word), word -> {sort_key_expr}))))""",
        "staying": """sort_array(array_distinct(
            filter(claims, (claim, n) -> n = 0 OR claims[n - 1].word < claim.word).hit_no))""",
        "detections": "transform(staying, n -> hits[n])",
    }
    df = docs.select("doc_id", "text")
    for name, expr in column_exprs.items():
        df = df.selectExpr("*", f"{expr} AS {name}")
    max_priority = max(signature.priority for signature in signatures)
    return df.selectExpr(
        "doc_id",
        "bigint(size(words)) AS n_words",
        "detections",
        "transform(array_except(transform(hits, (hit, n) -> n), staying), n -> hits[n]) AS suppressed",
        "sort_array(array_distinct(detections.label)) AS labels",
        f"coalesce(array_max(detections.priority), 0) / {max_priority}D AS score",
    )


def _compile_signature(rule_no: int, signature: Signature) -> dict[str, object]:
    """Convert a signature to a rule whose pattern matches position-tagged words."""
    pattern = (
        f" (?:{signature.pattern})".replace("_", "[^<]++").replace(" ", r"(?:<\d++>)")
        + "(?![^<])"
    )
    return {"rule_no": rule_no, **signature._replace(pattern=pattern)._asdict()}
