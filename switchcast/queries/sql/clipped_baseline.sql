-- What remains per series and time of day when points beyond three standard deviations are removed
-- until none is left.
WITH RECURSIVE points AS (
    SELECT fitur, is_success, trx_date, CAST(sum(total_trx) AS BIGINT) AS y
    FROM summary_daily
    WHERE isocode = 210 AND trx_date IS NOT NULL AND fitur IS NOT NULL
      AND is_success IS NOT NULL AND total_trx IS NOT NULL
    GROUP BY ALL
),
remaining AS (
    SELECT fitur, is_success, CAST(hour(trx_date) * 2 + minute(trx_date) // 30 AS INTEGER) AS slot,
           CAST(y AS HUGEINT) AS y, 0 AS pass
    FROM points
    UNION ALL
    SELECT fitur, is_success, slot, y, pass + 1
    FROM (
        SELECT *, (n * y - total) * (n * y - total) > 9 * (n * squares - total * total) AS is_far
        FROM (
            SELECT *, count(*) OVER w AS n, sum(y) OVER w AS total, sum(y * y) OVER w AS squares
            FROM remaining
            WINDOW w AS (PARTITION BY fitur, is_success, slot)
        )
    )
    QUALIFY bool_or(is_far) OVER (PARTITION BY fitur, is_success, slot) AND NOT is_far
),
passes AS (
    SELECT fitur, is_success, slot, pass, count(*) AS n, avg(y) AS mean, max(y) AS largest
    FROM remaining GROUP BY ALL
)
SELECT fitur, is_success, slot, max(n) AS n_points, min(n) AS n_kept, max(pass) AS rounds,
       arg_max(mean, pass) AS mean_trx, CAST(arg_max(largest, pass) AS BIGINT) AS max_trx
FROM passes
GROUP BY ALL
