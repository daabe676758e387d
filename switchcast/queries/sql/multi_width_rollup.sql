-- Totals of responses at four bucket widths.
SELECT width_minutes, time_bucket(to_minutes(width_minutes), tanggal) AS trx_date, fitur,
       CASE WHEN responcode = '00' THEN 'sukses'
            WHEN responcode IN ('Q1', 'Q2', 'Q4', 'Q6', '68', '91', '92') THEN 'gagal_sistem'
            ELSE 'gagal_bisnis' END AS is_success,
       count(*) AS total_trx,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount
FROM atm_transaction, (VALUES (10), (15), (30), (60)) widths(width_minutes)
WHERE isocode = 210 AND tanggal IS NOT NULL
GROUP BY ALL
