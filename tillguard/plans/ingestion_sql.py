"""DuckDB reference queries for the ingestion jobs."""

from tillguard.plans.inputs_sql import PAYMENTS_CTE
from tillguard.sources.tables import NUMERIC_COLUMNS

ACCEPTED_TRAINING_LINES = rf"""
WITH split AS (
    SELECT file_name, [trim(regexp_replace(trim(field, ' '), '^"([^"]*)"$', '\1'), ' ')
                       FOR field IN string_split(regexp_replace(raw_line, '\r$', ''), ',')] AS written
    FROM training_lines),
cleaned AS (
    SELECT file_name, [IF(field IN ('', 'NA', 'NaN', 'null'), NULL, field) FOR field IN written] AS f FROM split)
SELECT file_name, {", ".join(f"try_cast(f[{n}] AS DOUBLE) AS {name}" for n, name in enumerate(NUMERIC_COLUMNS, 1))},
       try_cast(f[31] AS INT) AS label
FROM cleaned
WHERE len(f) = 31 AND coalesce(f[31], '0') IN ('0', '1')
  AND list_bool_and([field IS NULL OR (regexp_full_match(field, '[0-9eE.+-]+')
                                       AND isfinite(try_cast(field AS DOUBLE)) IS TRUE) FOR field IN f[1:30]])
"""


def _parse_json_number(field: str) -> str:
    return rf"""IF(json_type({field}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR (json_type({field}) = 'VARCHAR' AND regexp_full_match({field} ->> '$', '-?[0-9]+(\.[0-9]+)?')),
        {field} ->> '$', NULL)"""


def _last_json_field(key: str) -> str:
    return f"list_reverse(json_extract(doc, '$.*'))[list_position(list_reverse(json_keys(doc)), '{key}')]"


REQUESTS_CTES = f"""request_fields AS (
    SELECT request_id, received_at, json_type(doc) = 'OBJECT' AS is_object,
           {_last_json_field("card_id")} AS c, {_last_json_field("amount")} AS a, {_last_json_field("merchant")} AS m,
           {_last_json_field("timestamp")} AS t, {_last_json_field("additional_features")} AS extras
    FROM (SELECT DISTINCT request_id, received_at, IF(json_valid(body), body, 'null') AS doc FROM score_requests)),
request_checks AS (
    SELECT *, try_cast({_parse_json_number("a")} AS DOUBLE) AS money, try_cast({_parse_json_number("t")} AS DECIMAL(38, 18)) AS seconds,
           CASE WHEN NOT is_object THEN 'malformed'
                WHEN json_type(c) IS DISTINCT FROM 'VARCHAR' THEN 'card_id'
                WHEN isfinite(money) IS NOT TRUE THEN 'amount'
                WHEN json_type(m) IS DISTINCT FROM 'VARCHAR' THEN 'merchant'
                WHEN (try_cast(seconds AS BIGINT) = seconds) IS NOT TRUE THEN 'timestamp'
                WHEN json_type(extras) != 'OBJECT' THEN 'additional_features' END AS error_reason
    FROM request_fields),
requests AS (
    SELECT request_id, received_at, c ->> '$' AS card_id, money AS amount, m ->> '$' AS merchant,
           try_cast(seconds AS BIGINT) AS epoch_s, coalesce(extras::VARCHAR, '{{}}') AS additional_features,
           error_reason
    FROM request_checks WHERE error_reason IS NULL
    UNION ALL BY NAME
    SELECT request_id, received_at, error_reason FROM request_checks WHERE error_reason IS NOT NULL)"""

VALIDATED_REQUESTS = (
    f"WITH {REQUESTS_CTES} SELECT * EXCLUDE (received_at) FROM requests"
)

MERGED_CARD_HISTORY = f"""
WITH {PAYMENTS_CTE}, {REQUESTS_CTES}
FROM (SELECT 'feed' AS source, txn_id AS source_id, card_id, epoch_s, amount, merchant, received_at FROM payments
      UNION ALL
      SELECT 'request', request_id, card_id, epoch_s, amount, merchant, received_at
      FROM requests WHERE error_reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY received_at DESC, source DESC, source_id DESC) <= 10000
"""
