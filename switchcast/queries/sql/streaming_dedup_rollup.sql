-- Totals of the first timely delivery of each response.
WITH messages AS (
    SELECT * FROM atm_transaction
    WHERE isocode = 210 AND received_at <= tanggal + INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY trx_id, tanggal ORDER BY received_at) = 1
)
SELECT time_bucket(INTERVAL 30 MINUTE, tanggal) AS trx_date, fitur,
       CASE WHEN responcode = '00' THEN 'sukses'
            WHEN responcode IN ('Q1', 'Q2', 'Q4', 'Q6', '68', '91', '92') THEN 'gagal_sistem'
            ELSE 'gagal_bisnis' END AS is_success,
       count(*) AS total_trx,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount
FROM messages
GROUP BY ALL
