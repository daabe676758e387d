-- The snapshot and the stopgap table after the first run of a day.
WITH today AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, tanggal) AS trx_date,
           left(fitur, 50) AS fitur, isocode, left(responcode, 50) AS responcode,
           count(*) AS total_trx,
           CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
           CASE WHEN responcode = '00' THEN 'sukses'
                WHEN responcode IN ('Q1', 'Q2', 'Q4', 'Q6', '68', '91', '92') THEN 'gagal_sistem'
                ELSE 'gagal_bisnis' END AS is_success
    FROM atm_transaction t
    WHERE isocode = 210 AND tanggal = TIMESTAMP '2024-01-31 00:00:00'
    GROUP BY 1, t.fitur, t.isocode, t.responcode
),
new_realtime AS (
    SELECT * FROM today
    UNION ALL
    SELECT * FROM summary_realtime WHERE NOT EXISTS (FROM today)
),
covering AS (
    SELECT * FROM (FROM summary_daily UNION ALL FROM summary_h1)
    WHERE isocode = 210 AND trx_date::DATE = DATE '2024-01-30'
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
    WHERE isocode = 210 AND tanggal::DATE = DATE '2024-01-30' AND NOT EXISTS (FROM covering)
    GROUP BY 1, t.fitur, t.isocode, t.responcode
),
new_h1 AS (
    SELECT * FROM yesterday
    UNION ALL
    SELECT * FROM summary_h1 WHERE NOT EXISTS (FROM yesterday)
)
SELECT 'summary_realtime' AS table_name, * FROM new_realtime
UNION ALL
SELECT 'summary_h1', * FROM new_h1
