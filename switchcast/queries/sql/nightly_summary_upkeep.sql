-- What each of four nightly runs adds to the summary, and the totals of those keys after the run.
WITH added AS (
    SELECT greatest(greatest(tanggal, received_at)::DATE + 1, DATE '2024-01-28')::TIMESTAMP AS run_at,
           time_bucket(INTERVAL 30 MINUTE, tanggal) AS trx_date,
           left(t.fitur, 50) AS fitur, left(t.responcode, 50) AS responcode,
           CASE WHEN t.responcode = '00' THEN 'sukses'
                WHEN t.responcode IN ('Q1', 'Q2', 'Q4', 'Q6', '68', '91', '92') THEN 'gagal_sistem'
                ELSE 'gagal_bisnis' END AS is_success,
           1 AS added_trx, 1 AS total_trx, amount AS total_amount
    FROM atm_transaction t
    WHERE isocode = 210 AND tanggal < DATE '2024-01-31' AND received_at < DATE '2024-01-31'
),
by_run AS (
    SELECT run_at, trx_date, fitur, responcode, is_success,
           sum(added_trx) AS added_trx, sum(total_trx) AS total_trx, sum(total_amount) AS total_amount
    FROM (FROM added UNION ALL BY NAME FROM summary_daily WHERE isocode = 210)
    GROUP BY ALL
)
SELECT run_at, trx_date, fitur, responcode, is_success, added_trx::BIGINT AS added_trx,
       (sum(total_trx) OVER so_far)::BIGINT AS total_trx,
       sum(total_amount) OVER so_far AS total_amount
FROM by_run
WINDOW so_far AS (PARTITION BY trx_date, fitur, responcode, is_success ORDER BY run_at NULLS FIRST)
QUALIFY run_at IS NOT NULL
