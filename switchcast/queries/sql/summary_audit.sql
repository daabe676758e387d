-- Faults per summary table and day.
WITH stored AS (
    SELECT *,
           CASE WHEN responcode = '00' THEN 'sukses'
                WHEN responcode IN ('Q1', 'Q2', 'Q4', 'Q6', '68', '91', '92') THEN 'gagal_sistem'
                ELSE 'gagal_bisnis' END AS right_label
    FROM (
        SELECT 'summary_daily' AS table_name, * FROM summary_daily
        UNION ALL SELECT 'summary_h1', * FROM summary_h1
        UNION ALL SELECT 'summary_realtime', * FROM summary_realtime
    )
)
SELECT table_name, trx_date::DATE AS trx_day,
       count(*) AS row_count,
       count(*) - count(DISTINCT stored) AS repeated_rows,
       count(DISTINCT time_bucket(INTERVAL 30 MINUTE, trx_date)) FILTER (isocode = 210)
           AS half_hours,
       count(*) FILTER (trx_date <> time_bucket(INTERVAL 30 MINUTE, trx_date)) AS off_grid_rows,
       count(*) FILTER (total_trx IS NULL OR total_trx < 1) AS bad_count_rows,
       count(*) FILTER (is_success IS DISTINCT FROM right_label) AS mislabelled_rows
FROM stored
GROUP BY 1, 2
