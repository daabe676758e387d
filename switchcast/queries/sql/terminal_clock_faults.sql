-- Terminals that dated rows after their arrival, or over a year before it.
SELECT terminal_id,
       count(*) AS timed_rows,
       count(*) FILTER (tanggal > received_at) AS ahead_rows,
       max(epoch(tanggal - received_at)) FILTER (tanggal > received_at) AS max_lead_seconds,
       count(*) FILTER (time_bucket(INTERVAL 30 MINUTE, tanggal) > received_at) AS misplaced_rows,
       count(*) FILTER (tanggal < received_at - INTERVAL 365 DAY) AS reset_rows
FROM atm_transaction
WHERE terminal_id IS NOT NULL AND tanggal IS NOT NULL
GROUP BY terminal_id
HAVING ahead_rows > 0 OR reset_rows > 0
