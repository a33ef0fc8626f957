"""Validation of raw JSON scoring requests.

Spark's parser rounds numbers and does not report whether a field was a string, so type tags are added before
parsing: every string is prefixed with ``s``, and every other scalar is quoted and prefixed with ``n``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.functions.numeric import finite_or_null, text
from tillguard.runtime import materialize
from tillguard.sources.store import Store

REQUEST_COLUMNS = ("card_id", "amount", "merchant", "epoch_s", "additional_features")

BODY_FIELDS = ("card_id", "amount", "merchant", "timestamp", "additional_features")
BODY_SCHEMA = (
    "".join(f"s{field} string, " for field in BODY_FIELDS) + "_unparsed_body string"
)
STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', '_unparsed_body')"
)

# Each match is anchored to the end of the previous one, so tagging takes linear time and stops at invalid JSON.
STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
SCALAR_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false|null"
)
NEXT_STRING_PATTERN = rf'\G([^"]*+")({STRING_TAIL_PATTERN})'
NEXT_SCALAR_PATTERN = (
    rf'\G((?:[\s{{}}\[\]:,]++|"{STRING_TAIL_PATTERN})*+)({SCALAR_PATTERN})(?!\s*:)'
)
TAGGED_VALUE_PATTERN = rf'"n([^"]*+)"|(")s({STRING_TAIL_PATTERN})'

# Matches a tagged number, or a tagged string containing a plain decimal.
NUMERIC_PATTERN = r"\A(?:n-?[0-9].*|s-?[0-9]++(?:\.[0-9]++)?)\z"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse each ``body`` into typed columns. Invalid rows get null values and an ``error_reason`` instead.

    The reason is 'malformed' unless the body is exactly one JSON object. Otherwise it names the first
    field that is missing or has the wrong type. Supports both batch and streaming DataFrames.
    """
    tag_strings_expr = f"regexp_replace(body, {text(NEXT_STRING_PATTERN)}, '$1s$2')"
    tagged_body_expr = f"""regexp_replace({tag_strings_expr}, {text(NEXT_SCALAR_PATTERN)}, '$1"n$2"') AS _tagged"""
    parsed_df = requests.selectExpr("*", tagged_body_expr).selectExpr(
        "*", f"from_json(_tagged, '{BODY_SCHEMA}', {STRICT_JSON_OPTIONS}) AS _json"
    )
    additional_features_expr = f"""CASE WHEN _json.sadditional_features IS NULL THEN '{{}}'
        ELSE regexp_replace(_json.sadditional_features, {text(TAGGED_VALUE_PATTERN)}, '$1$2$3') END"""
    typed_df = parsed_df.selectExpr(
        *requests.columns,
        f"{_is_single_object('_tagged')} AND _json IS NOT NULL AND _json._unparsed_body IS NULL AS _well_formed",
        f"{_extract_string('_json.scard_id')} AS card_id",
        f"try_cast({_extract_number_text('_json.samount')} AS DOUBLE) AS amount",
        f"{_extract_string('_json.smerchant')} AS merchant",
        f"{_extract_number_text('_json.stimestamp')} AS _time",
        f"{additional_features_expr} AS additional_features",
    ).selectExpr("*", f"{_parse_exact_long('_time')} AS epoch_s")
    error_reason_expr = f"""CASE
        WHEN _well_formed IS NOT TRUE THEN 'malformed'
        WHEN card_id IS NULL THEN 'card_id'
        WHEN {finite_or_null('amount')} IS NULL THEN 'amount'
        WHEN merchant IS NULL THEN 'merchant'
        WHEN epoch_s IS NULL THEN 'timestamp'
        WHEN NOT startswith(additional_features, '{{') THEN 'additional_features' END"""
    return typed_df.selectExpr("*", f"{error_reason_expr} AS error_reason").selectExpr(
        *requests.columns,
        *(
            f"IF(error_reason IS NULL, {column}, NULL) AS {column}"
            for column in REQUEST_COLUMNS
        ),
        "error_reason",
    )


def load_requests(requests: DataFrame, store: Store) -> DataFrame:
    """Append new requests to the store's ``valid`` and ``quarantine`` tables, and return the union of both."""
    validated_df = validate_requests(
        requests.select("request_id", "received_at", "body")
    )
    new_df = validated_df.withColumn(
        "body", F.expr("IF(error_reason IS NULL, NULL, body)")
    ).distinct()
    for table in ("valid", "quarantine"):
        if store.versions(table):
            new_df = new_df.join(store.log(table), "request_id", "left_anti")
    materialized_df = materialize(new_df)
    store.write(
        valid=materialized_df.filter("error_reason IS NULL").drop(
            "body", "error_reason"
        ),
        quarantine=materialized_df.filter("error_reason IS NOT NULL").drop(
            *REQUEST_COLUMNS
        ),
    )
    return store.log("valid").unionByName(
        store.log("quarantine"), allowMissingColumns=True
    )


def _is_single_object(body: str) -> str:
    """Build a SQL predicate that checks that ``body`` is exactly one JSON object.

    Spark's parsers ignore content after the first value, so the body is wrapped in an array to detect it.
    The second length check catches a body that closes the array itself.
    """
    object_start_pattern = text(r"\A\s*\{")
    return f"""({body} RLIKE {object_start_pattern}
        AND json_array_length(concat('[', {body}, ']')) = 1
        AND json_array_length(concat('[', {body}, ',0]')) = 2)"""


def _extract_string(field: str) -> str:
    return f"IF(startswith({field}, 's'), substr({field}, 2), NULL)"


def _extract_number_text(field: str) -> str:
    return f"IF({field} RLIKE {text(NUMERIC_PATTERN)}, substr({field}, 2), NULL)"


def _parse_exact_long(number_expr: str) -> str:
    """Build a SQL expression that parses numeric text as an exact long, or null if it is not one.

    Shifts the decimal point in the text to avoid losing precision in a cast to double.
    """
    sign, integer_part, fraction, exponent = (
        f"regexp_extract({number_expr}, '(-?)([0-9]+)[.]?([0-9]*)[eE]?(.*)', {group})"
        for group in range(1, 5)
    )
    digits = f"trim(TRAILING '0' FROM {integer_part} || {fraction})"
    n_zeros = f"(bigint(IF({exponent} = '', 0, try_cast({exponent} AS INT))) + length({integer_part}) - length({digits}))"
    return f"""coalesce(try_cast({number_expr} AS BIGINT), CASE
        WHEN {digits} = '' THEN 0
        WHEN {n_zeros} BETWEEN 0 AND 18 THEN try_cast({sign} || {digits} || repeat('0', int({n_zeros})) AS BIGINT) END)"""
