-- Points over five median absolute deviations from their time of day's median.
WITH points AS (
    SELECT fitur, is_success, trx_date, CAST(sum(total_trx) AS BIGINT) AS y
    FROM summary_daily
    WHERE isocode = 210 AND trx_date IS NOT NULL AND fitur IS NOT NULL
      AND is_success IS NOT NULL AND total_trx IS NOT NULL
    GROUP BY ALL
),
slotted AS (
    SELECT *, CAST(hour(trx_date) * 2 + minute(trx_date) // 30 AS INTEGER) AS slot FROM points
),
medians AS (
    SELECT fitur, is_success, slot, median(y) AS median_trx
    FROM slotted GROUP BY ALL HAVING count(*) >= 7
),
spreads AS (
    SELECT fitur, is_success, slot, median_trx, median(abs(y - median_trx)) AS mad
    FROM slotted JOIN medians USING (fitur, is_success, slot) GROUP BY ALL
)
SELECT fitur, is_success, trx_date, y, median_trx, mad, (y - median_trx) / greatest(mad, 1) AS score
FROM slotted JOIN spreads USING (fitur, is_success, slot)
WHERE abs(y - median_trx) > 5 * greatest(mad, 1)
