-- Summary rows per day in the long-term and the stopgap table.
SELECT day::DATE AS trx_day,
       (SELECT count(*) FROM summary_daily WHERE isocode = 210 AND trx_date::DATE = day)
           AS total_in_summary_daily,
       (SELECT count(*) FROM summary_h1 WHERE isocode = 210 AND trx_date::DATE = day)
           AS total_in_summary_h1,
       NOT EXISTS (
           FROM (FROM summary_daily UNION ALL FROM summary_h1)
           WHERE isocode = 210 AND trx_date::DATE = day
       ) AS needs_backfill
FROM generate_series(DATE '2023-12-27', DATE '2024-01-29', INTERVAL 1 DAY) calendar(day)
