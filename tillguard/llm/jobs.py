"""Preconfigured corpus jobs. Each runs one operator with production settings on a directory of tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``pages`` (page_id, url, html)
and ``benchmark`` (item_id, text).
"""

import os

from pyspark.sql import DataFrame, SparkSession

from tillguard.functions.numeric import text
from tillguard.llm.decontamination import find_contamination
from tillguard.llm.html_extraction import extract_main_text
from tillguard.llm.license_rules import KEY_PHRASES
from tillguard.llm.licenses import scan_licenses
from tillguard.llm.mixing import MixConfig, plan_mix
from tillguard.llm.quality import BASE_STATISTICS, score_quality
from tillguard.llm.secret_scans import PLAINTEXT_PATTERNS, scan_secrets
from tillguard.llm.sharding import assign_shards
from tillguard.llm.simhash import find_near_duplicates
from tillguard.llm.token_counts import count_tokens
from tillguard.llm.toxicity import fit_toxicity
from tillguard.llm.url_filters import RULE_SCHEMA, apply_url_rules
from tillguard.runtime import create_local_df, repartition_small_scan

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"
TOXIC_SCORE = 0.7

# Weights cycle through 1, 2, 3 over the sources sorted by name.
SOURCE_MIX = MixConfig(weigh=lambda sources: [1 + i % 3 for i in range(len(sources))])

N_SHARDS = 40

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the model's context length.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts_df = count_tokens(
        repartition_small_scan(read_corpus(spark, data_dir)), tokenizer_path
    )
    return counts_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "n_chunks",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licences it mentions.

    The base columns report matches of the three key phrases, even inside longer notices. Their labels are always kept.
    """
    base_expr = f"filter(concat(detections, suppressed), hit -> hit.rule_no < {len(KEY_PHRASES)}) AS base"
    scanned_df = scan_licenses(read_corpus(spark, data_dir)).selectExpr("*", base_expr)
    return scanned_df.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(labels, base.label)), ',') AS labels",
        "score",
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate cluster."""
    clusters_df = find_near_duplicates(
        repartition_small_scan(read_corpus(spark, data_dir)),
        SHINGLE_WORDS,
        MAX_BIT_DISTANCE,
    )
    return clusters_df.selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents that are short, repetitive or outliers for their language and source."""
    scored_df = score_quality(repartition_small_scan(read_corpus(spark, data_dir)))
    return scored_df.select(
        "doc_id", *BASE_STATISTICS, "base_failed", "kept", "distance"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the IDs are held out from training for evaluation."""
    docs = repartition_small_scan(read_corpus(spark, data_dir))
    model = fit_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    )
    return model.score(docs).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {TOXIC_SCORE}D) AS predicted",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix, including repeated copies."""
    mix_df = plan_mix(repartition_small_scan(read_corpus(spark, data_dir)), SOURCE_MIX)
    return mix_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards of similar byte size, keeping identical texts in the same shard."""
    return build_shard_manifest(read_corpus(spark, data_dir))


def build_shard_manifest(docs: DataFrame) -> DataFrame:
    """Return each row's shard and slot.

    ``grown_shard`` is null because shards are balanced by bytes, so assignments after adding a shard are not predictable.
    """
    return assign_shards(docs, N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL. Unmatched pages are allowed."""
    return apply_url_rules(
        read_corpus(spark, data_dir, "pages"),
        create_local_df(spark, URL_RULES, RULE_SCHEMA).coalesce(1),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values.

    The counts and ``base_sha256`` cover the plaintext patterns; ``spans`` also includes validated keys and tokens.
    """

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    plaintext_spans = f"filter(spans, span -> span.kind IN ({', '.join(map(text, PLAINTEXT_PATTERNS))}))"
    return scan_secrets(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = {text(kind)}))) AS n_{kind}"
            for kind in PLAINTEXT_PATTERNS
        ),
        f"sha2({format_spans(plaintext_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with up to 20% of its words edited.

    Items under five words count only if they make up most of the document; otherwise they go in ``short_item_ids``.
    """
    matches_df = find_contamination(
        repartition_small_scan(read_corpus(spark, data_dir)),
        read_corpus(spark, data_dir, "benchmark"),
    )
    return matches_df.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "array_join(transform(matches, hit -> string(hit.item_id)), ',') AS item_ids",
        "array_min(matches.n_edits) AS fewest_edits",
        "array_join(transform(short_matches, hit -> string(hit.item_id)), ',') AS short_item_ids",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a block classifier trained on labels from the pages' own markup."""
    extracted_df = extract_main_text(
        repartition_small_scan(read_corpus(spark, data_dir, "pages"))
    )
    return extracted_df.selectExpr("*", "bigint(length(text)) AS n_chars")
