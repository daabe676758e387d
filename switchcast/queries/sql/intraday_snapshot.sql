-- The snapshot table after a refresh: today's totals, or its old rows if there are none.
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
)
SELECT * FROM new_realtime
