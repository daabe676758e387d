-- The day so far at the latest cutoff that covers any response received by its half hour's end.
WITH cutoffs AS (
    SELECT DISTINCT time_bucket(INTERVAL 30 MINUTE, received_at) AS cutoff FROM atm_transaction
),
covered AS (
    SELECT t.*
    FROM cutoffs JOIN atm_transaction t
      ON tanggal BETWEEN date_trunc('day', cutoff) AND cutoff
     AND received_at < cutoff + INTERVAL 30 MINUTE
    WHERE isocode = 210
    QUALIFY cutoff = max(cutoff) OVER ()
)
SELECT time_bucket(INTERVAL 30 MINUTE, tanggal) AS trx_date,
       left(fitur, 50) AS fitur, isocode, left(responcode, 50) AS responcode,
       count(*) AS total_trx,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
       CASE WHEN responcode = '00' THEN 'sukses'
            WHEN responcode IN ('Q1', 'Q2', 'Q4', 'Q6', '68', '91', '92') THEN 'gagal_sistem'
            ELSE 'gagal_bisnis' END AS is_success
FROM covered t
GROUP BY 1, t.fitur, t.isocode, t.responcode
