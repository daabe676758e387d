-- The alerts that stand once the whole log has arrived.
WITH tagged AS (
    SELECT tanggal, left(fitur, 50) AS fitur, isocode, amount,
           CASE WHEN responcode = '00' THEN 'sukses'
                WHEN responcode IN ('Q1', 'Q2', 'Q4', 'Q6', '68', '91', '92') THEN 'gagal_sistem'
                ELSE 'gagal_bisnis' END AS is_success
    FROM atm_transaction
    WHERE received_at <= tanggal + INTERVAL 24 HOUR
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
      AND trx_date + INTERVAL 30 MINUTE <= (SELECT max(received_at) FROM atm_transaction)
    GROUP BY ALL
)
SELECT trx_date, fitur, is_success, forecast_trx, actual_trx,
       if(actual_trx > forecast_trx, 'high', 'low') AS direction
FROM compared
WHERE CASE WHEN forecast_trx > 0 THEN abs(actual_trx - forecast_trx) > 3 * sqrt(forecast_trx) END
