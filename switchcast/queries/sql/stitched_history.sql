-- One history in which each day and message type comes from the first table that has it.
WITH stitched AS (
    SELECT *
    FROM (
        SELECT *, 1 AS precedence, 'summary_daily' AS source_table FROM summary_daily
        UNION ALL SELECT *, 2, 'summary_h1' FROM summary_h1
        UNION ALL SELECT *, 3, 'summary_realtime' FROM summary_realtime
    )
    WHERE trx_date IS NOT NULL AND isocode IS NOT NULL
    QUALIFY precedence = min(precedence) OVER (PARTITION BY trx_date::DATE, isocode)
)
SELECT trx_date, fitur, isocode, is_success,
       CAST(sum(total_trx) AS BIGINT) AS total_trx, sum(total_amount) AS total_amount, source_table
FROM stitched
GROUP BY ALL
