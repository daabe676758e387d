-- Nulls, repeats and clock faults per day of arrival and feature.
SELECT received_at::DATE AS received_day, fitur,
       count(*) AS row_count,
       count(*) - count(DISTINCT trx_id) AS repeated_rows,
       count(*) FILTER (tanggal IS NULL) AS null_time,
       count(*) FILTER (isocode = 210 AND responcode IS NULL) AS null_code,
       count(*) FILTER (isocode = 210 AND amount IS NULL) AS null_amount,
       count(*) FILTER (tanggal > received_at) AS future_rows,
       count(*) FILTER (tanggal::DATE < received_at::DATE) AS missed_day_rows
FROM atm_transaction
GROUP BY ALL
