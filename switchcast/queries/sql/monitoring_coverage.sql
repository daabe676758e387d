-- Responses, active configs and stored forecasts per feature and outcome.
WITH traffic AS (
    SELECT left(fitur, 50) AS fitur,
           CASE WHEN responcode = '00' THEN 'sukses'
                WHEN responcode IN ('Q1', 'Q2', 'Q4', 'Q6', '68', '91', '92') THEN 'gagal_sistem'
                ELSE 'gagal_bisnis' END AS is_success,
           count(*) AS n
    FROM atm_transaction WHERE isocode = 210 GROUP BY ALL
),
configs AS (
    SELECT fitur, is_success, count(*) AS n
    FROM forecast_config WHERE isocode = 210 AND is_active = 'Y' GROUP BY ALL
),
forecasts AS (
    SELECT fitur, is_success, count(*) AS n, max(trx_date) AS last_forecast
    FROM forecast_store WHERE isocode = 210 GROUP BY ALL
)
SELECT fitur, is_success, coalesce(traffic.n, 0) AS total_trx,
       coalesce(configs.n, 0) AS active_configs, coalesce(forecasts.n, 0) AS forecast_rows,
       last_forecast
FROM traffic
FULL JOIN configs USING (fitur, is_success)
FULL JOIN forecasts USING (fitur, is_success)
WHERE fitur IS NOT NULL AND is_success IS NOT NULL
