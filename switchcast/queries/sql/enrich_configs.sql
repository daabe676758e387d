-- The active configs, with the further values that their templates may use.
SELECT *, is_success AS is_success_ori,
       (SELECT count(*) FROM summary_daily WHERE isocode = 210 AND trx_date::DATE = '2024-01-29')
           AS total_in_summary_daily,
       (SELECT count(*) FROM summary_h1 WHERE isocode = 210 AND trx_date::DATE = '2024-01-29')
           AS total_in_summary_h1
FROM forecast_config
WHERE is_active = 'Y'
