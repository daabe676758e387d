-- The least-squares line of every series and metric.
WITH sums AS (
    SELECT fitur, is_success, trx_date,
           CAST(sum(total_trx) AS DOUBLE) AS total_trx,
           CAST(sum(total_amount) AS DOUBLE) AS total_amount
    FROM summary_daily
    WHERE isocode = 210 AND trx_date IS NOT NULL AND fitur IS NOT NULL AND is_success IS NOT NULL
    GROUP BY ALL
),
points AS (
    SELECT *, epoch(trx_date - min(trx_date) OVER (PARTITION BY fitur, is_success, metric))
              / 86400 AS x
    FROM (UNPIVOT sums ON total_trx, total_amount INTO NAME metric VALUE y)
)
SELECT fitur, is_success, metric, count(*) AS n_points, min(trx_date) AS first_ds,
       regr_slope(y, x) AS slope_per_day, regr_intercept(y, x) AS intercept
FROM points
GROUP BY ALL
HAVING count(*) >= 2
