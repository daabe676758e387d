-- Each series on a regular grid: 0 in quiet half hours, null on days never loaded.
WITH points AS (
    SELECT fitur, is_success, trx_date, CAST(sum(total_trx) AS BIGINT) AS y
    FROM summary_daily
    WHERE isocode = 210 AND trx_date IS NOT NULL AND fitur IS NOT NULL
      AND is_success IS NOT NULL AND total_trx IS NOT NULL
    GROUP BY ALL
),
buckets AS (
    SELECT fitur, is_success, time_bucket(INTERVAL 30 MINUTE, trx_date) AS ds,
           CAST(sum(y) AS BIGINT) AS total
    FROM points GROUP BY ALL
),
grid AS (
    SELECT fitur, is_success, unnest(generate_series(min(ds), max(ds), INTERVAL 30 MINUTE)) AS ds
    FROM buckets GROUP BY fitur, is_success
)
SELECT fitur, is_success, ds,
       coalesce(total, CASE WHEN ds::DATE IN (SELECT trx_date::DATE FROM points) THEN 0 END) AS y,
       total IS NOT NULL AS observed
FROM grid LEFT JOIN buckets USING (fitur, is_success, ds)
