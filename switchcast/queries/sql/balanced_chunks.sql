-- The log in order of arrival, in 17 chunks.
SELECT trx_id, received_at,
       CAST(ntile(17) OVER (ORDER BY received_at, trx_id) - 1 AS INTEGER) AS chunk
FROM atm_transaction
