-- Summary rows of the responses that arrived within a day.
SELECT time_bucket(INTERVAL 30 MINUTE, tanggal) AS trx_date,
       fitur, isocode, responcode,
       count(*) AS total_trx,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
       CASE WHEN responcode = '00' THEN 'sukses'
            WHEN responcode IN ('Q1', 'Q2', 'Q4', 'Q6', '68', '91', '92') THEN 'gagal_sistem'
            ELSE 'gagal_bisnis' END AS is_success
FROM atm_transaction t
WHERE isocode = 210 AND received_at <= tanggal + INTERVAL 24 HOUR
GROUP BY 1, t.fitur, t.isocode, t.responcode
