-- The import lines that fit the summary table, in its columns and types.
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
SELECT time_value AS trx_date, left(fitur, 50) AS fitur, type_value AS isocode,
       left(responcode, 50) AS responcode, count_value AS total_trx, amount_value AS total_amount,
       CAST(NULL AS VARCHAR) AS is_success
FROM parsed
WHERE time_value IS NOT NULL AND type_value IS NOT NULL AND count_value IS NOT NULL
  AND (amount_value IS NOT NULL OR a IS NULL)
