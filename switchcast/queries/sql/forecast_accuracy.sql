-- Error measures of the stored forecasts per series and metric.
WITH tagged AS (
    SELECT tanggal, left(fitur, 50) AS fitur, isocode, amount,
           CASE WHEN responcode = '00' THEN 'sukses'
                WHEN responcode IN ('Q1', 'Q2', 'Q4', 'Q6', '68', '91', '92') THEN 'gagal_sistem'
                ELSE 'gagal_bisnis' END AS is_success
    FROM atm_transaction
),
compared AS (
    SELECT f.trx_date, f.fitur, f.is_success,
           CASE WHEN isfinite(total_trx) THEN total_trx END AS forecast_trx,
           count(tanggal) AS actual_trx,
           CASE WHEN isfinite(total_amount) THEN total_amount END AS forecast_amount,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS actual_amount
    FROM forecast_store f
    LEFT JOIN tagged t
      ON t.fitur = f.fitur AND t.isocode = f.isocode AND t.is_success = f.is_success
     AND tanggal >= trx_date AND tanggal < trx_date + INTERVAL 30 MINUTE
    WHERE trx_date >= TIMESTAMP '2024-01-27'
      AND trx_date < TIMESTAMP '2024-01-30 14:30:00'
    GROUP BY ALL
),
points AS (
    SELECT fitur, is_success, 'total_trx' AS metric, forecast_trx AS forecast, actual_trx AS actual
    FROM compared
    UNION ALL
    SELECT fitur, is_success, 'total_amount', forecast_amount, CAST(actual_amount AS DOUBLE)
    FROM compared
)
SELECT fitur, is_success, metric, count(*) AS n_points,
       avg(forecast - actual) AS bias,
       avg(abs(forecast - actual)) AS mae,
       sqrt(avg((forecast - actual) ** 2)) AS rmse,
       sum(abs(forecast - actual)) / nullif(sum(abs(actual)), 0) AS wape
FROM points
WHERE forecast IS NOT NULL
GROUP BY ALL
