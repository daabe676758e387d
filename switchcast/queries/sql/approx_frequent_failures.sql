-- Pairs of feature and code with at least 0.15% of all failures.
SELECT fitur, responcode, count(*) AS est_failures,
       CAST(sum(count(*)) OVER () AS BIGINT) AS all_failures
FROM atm_transaction
WHERE isocode = 210 AND responcode IS DISTINCT FROM '00'
GROUP BY fitur, responcode
QUALIFY est_failures >= 0.0015::DOUBLE * all_failures
