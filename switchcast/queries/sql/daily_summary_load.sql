-- Summary rows of the finished days that the long-term summary lacks.
WITH summarised AS (
    SELECT trx_date::DATE FROM summary_daily WHERE isocode = 210 AND trx_date IS NOT NULL
)
SELECT time_bucket(INTERVAL 30 MINUTE, tanggal) AS trx_date,
       left(fitur, 50) AS fitur, isocode, left(responcode, 50) AS responcode,
       count(*) AS total_trx,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
       CASE WHEN responcode = '00' THEN 'sukses'
            WHEN responcode IN ('Q1', 'Q2', 'Q4', 'Q6', '68', '91', '92') THEN 'gagal_sistem'
            ELSE 'gagal_bisnis' END AS is_success
FROM atm_transaction t
WHERE isocode = 210 AND tanggal < TIMESTAMP '2024-01-30' AND tanggal::DATE NOT IN (FROM summarised)
GROUP BY 1, t.fitur, t.isocode, t.responcode
