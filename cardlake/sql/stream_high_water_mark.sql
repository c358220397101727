SELECT max(transaction_time) AS max_transaction_time, max(loaded_at) AS max_loaded_at,
       count(*) AS rows_read
FROM txns
