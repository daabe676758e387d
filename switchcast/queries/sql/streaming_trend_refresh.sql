-- Straight-line forecasts of every series' volume at the last arrival.
WITH clock AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, max(received_at)) AS cutoff FROM atm_transaction
),
points AS (
    SELECT fitur, cutoff,
           CASE WHEN responcode = '00' THEN 'sukses'
                WHEN responcode IN ('Q1', 'Q2', 'Q4', 'Q6', '68', '91', '92') THEN 'gagal_sistem'
                ELSE 'gagal_bisnis' END AS is_success,
           epoch(time_bucket(INTERVAL 30 MINUTE, tanggal) - cutoff) / 1800 AS x, count(*) AS y
    FROM atm_transaction, clock
    WHERE isocode = 210 AND fitur IS NOT NULL AND tanggal < cutoff
      AND received_at <= tanggal + INTERVAL 24 HOUR
    GROUP BY ALL
),
lines AS (
    SELECT fitur, is_success, cutoff, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           unnest(generate_series(
               date_trunc('day', cutoff), cutoff + INTERVAL 30 MINUTE, INTERVAL 30 MINUTE
           )) AS trx_date
    FROM points
    GROUP BY fitur, is_success, cutoff
    HAVING count(*) >= 2
)
SELECT trx_date, fitur, is_success, intercept + slope * epoch(trx_date - cutoff) / 1800 AS total_trx
FROM lines
WHERE total_trx > 0.000001
