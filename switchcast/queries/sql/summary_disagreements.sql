-- Daily counts that differ between the first table that has a day and a later one that has it too.
WITH stored AS (
    SELECT *, trx_date::DATE AS trx_day
    FROM (
        SELECT *, 1 AS precedence, 'summary_daily' AS table_name FROM summary_daily
        UNION ALL SELECT *, 2, 'summary_h1' FROM summary_h1
        UNION ALL SELECT *, 3, 'summary_realtime' FROM summary_realtime
    )
    WHERE trx_date IS NOT NULL AND isocode IS NOT NULL
),
contested AS (
    SELECT DISTINCT trx_day, isocode, table_name AS other_table,
           arg_min(table_name, precedence) OVER (PARTITION BY trx_day, isocode) AS used_table
    FROM stored
    QUALIFY used_table <> other_table
)
SELECT trx_day, isocode, fitur, used_table, other_table,
       coalesce(sum(total_trx) FILTER (table_name = used_table), 0)::BIGINT AS used_trx,
       coalesce(sum(total_trx) FILTER (table_name = other_table), 0)::BIGINT AS other_trx
FROM stored JOIN contested USING (trx_day, isocode)
GROUP BY ALL
HAVING used_trx <> other_trx
