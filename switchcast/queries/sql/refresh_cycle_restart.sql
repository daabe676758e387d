-- Control totals of the three targets after one unbroken run with straight-line models.
WITH today AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, tanggal) AS trx_date,
           left(fitur, 50) AS fitur, isocode, left(responcode, 50) AS responcode,
           count(*) AS total_trx,
           CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
           CASE WHEN responcode = '00' THEN 'sukses'
                WHEN responcode IN ('Q1', 'Q2', 'Q4', 'Q6', '68', '91', '92') THEN 'gagal_sistem'
                ELSE 'gagal_bisnis' END AS is_success
    FROM atm_transaction t
    WHERE isocode = 210
      AND tanggal BETWEEN TIMESTAMP '2024-01-30 00:00:00' AND TIMESTAMP '2024-01-30 14:30:00'
    GROUP BY 1, t.fitur, t.isocode, t.responcode
),
new_realtime AS (
    SELECT * FROM today
    UNION ALL
    SELECT * FROM summary_realtime WHERE NOT EXISTS (FROM today)
),
covering AS (
    SELECT * FROM (FROM summary_daily UNION ALL FROM summary_h1)
    WHERE isocode = 210 AND trx_date::DATE = DATE '2024-01-29'
),
yesterday AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, tanggal) AS trx_date,
           left(fitur, 50) AS fitur, isocode, left(responcode, 50) AS responcode,
           count(*) AS total_trx,
           CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
           CASE WHEN responcode = '00' THEN 'sukses'
                WHEN responcode IN ('Q1', 'Q2', 'Q4', 'Q6', '68', '91', '92') THEN 'gagal_sistem'
                ELSE 'gagal_bisnis' END AS is_success
    FROM atm_transaction t
    WHERE isocode = 210 AND tanggal::DATE = DATE '2024-01-29' AND NOT EXISTS (FROM covering)
    GROUP BY 1, t.fitur, t.isocode, t.responcode
),
new_h1 AS (
    SELECT * FROM yesterday
    UNION ALL
    SELECT * FROM summary_h1 WHERE NOT EXISTS (FROM yesterday)
),
stitched AS (
    SELECT *
    FROM (
        SELECT *, 1 AS precedence, 'summary_daily' AS source_table FROM summary_daily
        UNION ALL SELECT *, 2, 'summary_h1' FROM new_h1
        UNION ALL SELECT *, 3, 'summary_realtime' FROM new_realtime
    )
    WHERE trx_date IS NOT NULL AND isocode IS NOT NULL
    QUALIFY precedence = min(precedence) OVER (PARTITION BY trx_date::DATE, isocode)
),
listed AS (
    SELECT *,
           CASE WHEN regexp_full_match(
               column_to_predict,
               '\s*\[\s*(("[^"]*"|''[^'']*'')\s*(,\s*("[^"]*"|''[^'']*'')\s*)*)?\]\s*'
           ) THEN [
               item[2:-2] FOR item IN regexp_extract_all(column_to_predict, '"[^"]*"|''[^'']*''')
           ] END AS metrics
    FROM forecast_config
),
wanted AS (
    SELECT config_id, fitur, isocode, is_success, unnest(list_distinct(metrics)) AS metric
    FROM listed
    WHERE is_active = 'Y' AND query_text IS NULL AND column_ds = 'trx_date'
      AND list_has_all(['total_trx', 'total_amount'], metrics)
),
points AS (
    SELECT config_id, metric, trx_date AS ds,
           CAST(sum(if(metric = 'total_trx', total_trx, total_amount)) AS DOUBLE) AS y
    FROM wanted JOIN stitched USING (fitur, isocode, is_success)
    WHERE trx_date < TIMESTAMP '2024-01-30 14:30:00'
    GROUP BY ALL
    HAVING y IS NOT NULL
),
lines AS (
    SELECT config_id, metric, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM (SELECT *, epoch(ds - TIMESTAMP '2024-01-30') / 1800 AS x FROM points)
    GROUP BY ALL
    HAVING count(*) >= 2
),
predicted AS (
    SELECT config_id, fitur, isocode, is_success, metric,
           TIMESTAMP '2024-01-30' + step * INTERVAL 30 MINUTE AS trx_date,
           intercept + slope * step AS yhat
    FROM wanted LEFT JOIN lines USING (config_id, metric), range(31) grid(step)
),
forecasts AS (
    SELECT trx_date, fitur, isocode, is_success,
           max(yhat) FILTER (metric = 'total_trx') AS total_trx,
           max(yhat) FILTER (metric = 'total_amount') AS total_amount
    FROM predicted
    GROUP BY config_id, trx_date, fitur, isocode, is_success
    HAVING min(coalesce(yhat, 0)) > 0.000001
    QUALIFY config_id = max(config_id) OVER (PARTITION BY trx_date, fitur, is_success)
),
new_store AS (
    SELECT * FROM forecasts
    UNION ALL
    SELECT * FROM forecast_store ANTI JOIN forecasts USING (trx_date, fitur, is_success)
)
SELECT table_name, trx_date::DATE AS trx_day, count(*) AS row_count,
       sum(total_trx) AS total_trx, sum(total_amount) AS total_amount
FROM (
    SELECT 'forecast_store' AS table_name, trx_date, total_trx, total_amount FROM new_store
    UNION ALL SELECT 'summary_realtime', trx_date, total_trx, total_amount FROM new_realtime
    UNION ALL SELECT 'summary_h1', trx_date, total_trx, total_amount FROM new_h1
)
GROUP BY ALL
