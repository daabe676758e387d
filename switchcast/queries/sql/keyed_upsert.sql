-- The forecast table after an upsert of last week's totals, moved seven days ahead.
WITH forecasts AS (
    SELECT trx_date + INTERVAL 7 DAY AS trx_date, fitur, isocode, is_success,
           CAST(sum(total_trx) AS DOUBLE) AS total_trx,
           CAST(sum(total_amount) AS DOUBLE) AS total_amount
    FROM summary_daily s
    WHERE isocode = 210 AND s.trx_date IS NOT NULL AND fitur IS NOT NULL AND is_success IS NOT NULL
    GROUP BY ALL
    HAVING sum(s.total_trx) > 0
),
new_store AS (
    SELECT * FROM forecasts
    UNION ALL
    SELECT * FROM forecast_store ANTI JOIN forecasts USING (trx_date, fitur, is_success)
)
SELECT * FROM new_store
