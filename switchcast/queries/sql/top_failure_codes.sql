-- The three most frequent failure codes per day and feature.
WITH counts AS (
    SELECT tanggal::DATE AS trx_day, fitur, responcode, count(*) AS failures
    FROM atm_transaction
    WHERE isocode = 210 AND tanggal IS NOT NULL AND responcode IS DISTINCT FROM '00'
    GROUP BY ALL
)
SELECT trx_day, fitur,
       CAST(row_number() OVER (
           PARTITION BY trx_day, fitur ORDER BY failures DESC, responcode NULLS LAST
       ) AS INTEGER) AS code_rank,
       responcode, failures,
       failures / sum(failures) OVER (PARTITION BY trx_day, fitur) AS failure_share
FROM counts
QUALIFY code_rank <= 3
