-- The days of the long-term summary that have late responses, with those added in.
WITH summarised AS (
    SELECT trx_date::DATE FROM summary_daily WHERE isocode = 210 AND trx_date IS NOT NULL
),
late AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, tanggal) AS trx_date, left(fitur, 50) AS fitur, isocode,
           left(responcode, 50) AS responcode, 1 AS total_trx, amount AS total_amount
    FROM atm_transaction
    WHERE isocode = 210 AND tanggal::DATE IN (FROM summarised)
),
stored AS (
    SELECT * EXCLUDE (is_success) FROM summary_daily
    WHERE isocode = 210 AND trx_date::DATE IN (SELECT trx_date::DATE FROM late)
)
SELECT trx_date, fitur, isocode, responcode,
       CAST(sum(total_trx) AS BIGINT) AS total_trx,
       CAST(sum(total_amount) AS DECIMAL(28, 2)) AS total_amount,
       CASE WHEN responcode = '00' THEN 'sukses'
            WHEN responcode IN ('Q1', 'Q2', 'Q4', 'Q6', '68', '91', '92') THEN 'gagal_sistem'
            ELSE 'gagal_bisnis' END AS is_success
FROM (FROM stored UNION ALL FROM late)
GROUP BY ALL
