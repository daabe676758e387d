-- Volume statistics per series, weekday and half hour of the day.
WITH points AS (
    SELECT fitur, is_success, trx_date, CAST(sum(total_trx) AS BIGINT) AS y
    FROM summary_daily
    WHERE isocode = 210 AND trx_date IS NOT NULL AND fitur IS NOT NULL
      AND is_success IS NOT NULL AND total_trx IS NOT NULL
    GROUP BY ALL
)
SELECT fitur, is_success, CAST(isodow(trx_date) AS INTEGER) AS weekday,
       CAST(hour(trx_date) * 2 + minute(trx_date) // 30 AS INTEGER) AS slot,
       count(*) AS n_points, avg(y) AS mean_trx, median(y) AS median_trx,
       stddev_samp(y) AS stddev_trx
FROM points
GROUP BY ALL
