-- Running counts of successes, today and yesterday, at each closed half hour.
WITH counts AS (
    SELECT fitur, trx_date,
           count(*) FILTER (
               tanggal >= TIMESTAMP '2024-01-30' AND tanggal < trx_date + INTERVAL 30 MINUTE
           ) AS today_trx,
           count(*) FILTER (
               tanggal + INTERVAL 1 DAY < trx_date + INTERVAL 30 MINUTE
           ) AS yesterday_trx
    FROM atm_transaction,
         range(TIMESTAMP '2024-01-30', TIMESTAMP '2024-01-30 14:30:00', INTERVAL 30 MINUTE)
             AS grid(trx_date)
    WHERE isocode = 210 AND responcode = '00' AND tanggal::TIME < TIME '14:30:00'
      AND tanggal::DATE IN (DATE '2024-01-29', DATE '2024-01-30')
    GROUP BY ALL
)
SELECT *, today_trx / nullif(yesterday_trx, 0) AS ratio FROM counts
