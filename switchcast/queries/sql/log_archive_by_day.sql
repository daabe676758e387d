-- Every row of the log, under the day of its event time.
SELECT tanggal::DATE AS trx_day, trx_id, tanggal, fitur, isocode, responcode, amount, terminal_id,
       received_at
FROM atm_transaction
