-- Each feature's runs of five or more system failures, at most five minutes apart.
WITH failures AS (
    SELECT fitur, tanggal, terminal_id,
           tanggal > lag(tanggal) OVER (PARTITION BY fitur ORDER BY tanggal) + INTERVAL 5 MINUTE
               AS opens_burst
    FROM atm_transaction
    WHERE isocode = 210 AND fitur IS NOT NULL AND received_at <= tanggal + INTERVAL 24 HOUR
      AND responcode IN ('Q1', 'Q2', 'Q4', 'Q6', '68', '91', '92')
),
numbered AS (
    SELECT *, count(*) FILTER (opens_burst) OVER (PARTITION BY fitur ORDER BY tanggal) AS burst
    FROM failures
)
SELECT fitur, min(tanggal) AS burst_start, max(tanggal) AS burst_end,
       count(*) AS failures, count(DISTINCT terminal_id) AS terminals
FROM numbered
GROUP BY fitur, burst
HAVING count(*) >= 5
