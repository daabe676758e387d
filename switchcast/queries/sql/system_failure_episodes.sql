-- Runs of adjacent half hours with many system failures, per feature.
WITH bad AS (
    SELECT fitur, time_bucket(INTERVAL 30 MINUTE, tanggal) AS start, count(*) AS n,
           count(*) FILTER (failed) AS failures, sum(amount) FILTER (failed) AS lost
    FROM (
        SELECT *, responcode IN ('Q1', 'Q2', 'Q4', 'Q6', '68', '91', '92') AS failed
        FROM atm_transaction
    )
    WHERE isocode = 210 AND tanggal IS NOT NULL AND fitur IS NOT NULL
    GROUP BY ALL
    HAVING failures >= 3 AND 4 * failures >= n
),
runs AS (
    SELECT *,
           start - row_number() OVER (PARTITION BY fitur ORDER BY start) * INTERVAL 30 MINUTE AS run
    FROM bad
)
SELECT fitur, min(start) AS episode_start, max(start) + INTERVAL 30 MINUTE AS episode_end,
       count(*) AS half_hours, CAST(sum(n) AS BIGINT) AS total_trx,
       CAST(sum(failures) AS BIGINT) AS system_failures,
       CAST(sum(lost) AS DECIMAL(28, 2)) AS failed_amount
FROM runs
GROUP BY fitur, run
