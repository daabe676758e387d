-- What each of a day's 48 runs saw, five minutes after its cutoff.
SELECT cutoff, fitur,
       CASE WHEN responcode = '00' THEN 'sukses'
            WHEN responcode IN ('Q1', 'Q2', 'Q4', 'Q6', '68', '91', '92') THEN 'gagal_sistem'
            ELSE 'gagal_bisnis' END AS is_success,
       count(DISTINCT (time_bucket(INTERVAL 30 MINUTE, tanggal), responcode)) AS snapshot_rows,
       count(*) AS total_trx,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount
FROM range(TIMESTAMP '2024-01-30', TIMESTAMP '2024-01-31', INTERVAL 30 MINUTE) runs(cutoff)
JOIN atm_transaction ON tanggal <= cutoff AND received_at <= cutoff + INTERVAL 5 MINUTE
WHERE isocode = 210 AND tanggal >= TIMESTAMP '2024-01-30'
GROUP BY ALL
