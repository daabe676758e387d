-- Runs of two or more empty half hours between busy ones, per feature.
WITH busy AS (
    SELECT fitur, time_bucket(INTERVAL 30 MINUTE, tanggal) AS start, count(*) AS n
    FROM atm_transaction
    WHERE isocode = 210 AND fitur IS NOT NULL AND received_at <= tanggal + INTERVAL 24 HOUR
    GROUP BY ALL
),
gaps AS (
    SELECT fitur, start + INTERVAL 30 MINUTE AS silent_from, lead(start) OVER w AS silent_until,
           n AS trx_before, lead(n) OVER w AS trx_after
    FROM busy
    WINDOW w AS (PARTITION BY fitur ORDER BY start)
)
SELECT fitur, silent_from, silent_until,
       date_diff('minute', silent_from, silent_until) // 30 AS half_hours, trx_before, trx_after
FROM gaps
WHERE half_hours >= 2
