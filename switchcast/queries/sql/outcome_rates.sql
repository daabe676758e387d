-- Outcome counts and rates per half hour and feature.
WITH responses AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, tanggal) AS trx_date, fitur,
           CASE WHEN responcode = '00' THEN 'sukses'
                WHEN responcode IN ('Q1', 'Q2', 'Q4', 'Q6', '68', '91', '92') THEN 'gagal_sistem'
                ELSE 'gagal_bisnis' END AS is_success
    FROM atm_transaction
    WHERE isocode = 210 AND tanggal IS NOT NULL
)
SELECT trx_date, fitur, count(*) AS total_trx,
       count(*) FILTER (is_success = 'sukses') AS sukses,
       count(*) FILTER (is_success = 'gagal_sistem') AS gagal_sistem,
       count(*) FILTER (is_success = 'gagal_bisnis') AS gagal_bisnis,
       sukses / total_trx AS success_rate,
       gagal_sistem / total_trx AS system_failure_rate
FROM responses
GROUP BY 1, 2
