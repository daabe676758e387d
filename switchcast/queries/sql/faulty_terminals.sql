-- Terminals with far more system failures than the others had in the same features and half hours.
WITH responses AS (
    SELECT terminal_id, fitur, time_bucket(INTERVAL 30 MINUTE, tanggal) AS half_hour,
           if(responcode IN ('Q1', 'Q2', 'Q4', 'Q6', '68', '91', '92'), 1, 0) AS failed
    FROM atm_transaction
    WHERE isocode = 210 AND terminal_id IS NOT NULL AND fitur IS NOT NULL AND tanggal IS NOT NULL
),
rated AS (
    SELECT terminal_id, failed,
           (sum(failed) OVER feature - sum(failed) OVER own_feature + 20 * 0.02::DOUBLE)
               / (count(*) OVER feature - count(*) OVER own_feature + 20) AS feature_rate,
           (sum(failed) OVER cell - sum(failed) OVER own_cell + feature_rate)
               / (count(*) OVER cell - count(*) OVER own_cell + 1) AS rate
    FROM responses
    WINDOW feature AS (PARTITION BY fitur), own_feature AS (PARTITION BY fitur, terminal_id),
           cell AS (PARTITION BY fitur, half_hour),
           own_cell AS (PARTITION BY fitur, half_hour, terminal_id)
)
SELECT terminal_id, count(*) AS total_trx, CAST(sum(failed) AS BIGINT) AS system_failures,
       sum(rate) AS expected_failures,
       (sum(failed) - sum(rate)) / nullif(sqrt(sum(rate)), 0) AS score
FROM rated
GROUP BY terminal_id
HAVING system_failures >= 5 AND score > 4
