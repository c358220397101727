WITH b AS (
    SELECT min(transaction_time) AS marker FROM txns
    WHERE loaded_at = (SELECT max(loaded_at) FROM txns)
)
SELECT 'max_transaction_time' AS name, marker, strftime(marker, '%Y-%m-%d %H:%M:%S.%f') AS value,
       (SELECT max(run_id) FROM markers) + 1 AS run_id,
       (SELECT max(entry_id) FROM markers) + 1 AS entry_id
FROM b WHERE marker IS NOT NULL
