-- Each value that keeps an import line out of the summary table.
WITH trimmed AS (
    SELECT *, trim(trx_date, ' ') AS d, trim(isocode, ' ') AS i,
           trim(total_trx, ' ') AS t, trim(total_amount, ' ') AS a
    FROM summary_import
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(d, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND d >= '1753' THEN TRY_CAST(d AS TIMESTAMP) END AS time_value,
           CASE WHEN regexp_full_match(i, '-?\d+') THEN TRY_CAST(i AS INTEGER) END AS type_value,
           CASE WHEN regexp_full_match(t, '-?\d+') THEN TRY_CAST(t AS BIGINT) END AS count_value,
           CASE WHEN regexp_full_match(a, '-?\d{1,26}(\.\d{1,2})?')
                THEN TRY_CAST(a AS DECIMAL(28, 2)) END AS amount_value
    FROM trimmed
)
SELECT *, if(trim(raw_value, ' ') <> '', 'invalid', 'missing') AS reason
FROM (
    SELECT line_id, 'trx_date' AS column_name, trx_date AS raw_value
    FROM parsed WHERE time_value IS NULL
    UNION ALL SELECT line_id, 'isocode', isocode FROM parsed WHERE type_value IS NULL
    UNION ALL SELECT line_id, 'total_trx', total_trx FROM parsed WHERE count_value IS NULL
    UNION ALL SELECT line_id, 'total_amount', total_amount
    FROM parsed WHERE amount_value IS NULL AND a IS NOT NULL
)
