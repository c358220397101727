WITH b AS (
    SELECT DISTINCT transaction_id, transaction_time, loaded_at FROM txns
    WHERE loaded_at = (SELECT max(loaded_at) FROM txns)
)
SELECT transaction_id, transaction_time, loaded_at,
       (SELECT count(*) FROM b) AS batch_transactions
FROM b ORDER BY transaction_time, transaction_id LIMIT 1
