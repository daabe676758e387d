-- Every transaction's half hour, outcome and rollup.
SELECT trx_id, received_at,
       strftime(time_bucket(INTERVAL 30 MINUTE, tanggal), '%Y-%m-%d %H:%M:%S') AS bucket_label,
       CASE WHEN responcode = '00' THEN 'sukses'
            WHEN responcode IN ('Q1', 'Q2', 'Q4', 'Q6', '68', '91', '92') THEN 'gagal_sistem'
            ELSE 'gagal_bisnis' END AS is_success,
       CASE WHEN isocode = 210
             AND tanggal BETWEEN TIMESTAMP '2024-01-30' AND TIMESTAMP '2024-01-30 14:30:00'
            THEN 'today'
            WHEN isocode = 210 AND tanggal::DATE = DATE '2024-01-29' THEN 'yesterday'
            ELSE 'none' END AS run_window
FROM atm_transaction
