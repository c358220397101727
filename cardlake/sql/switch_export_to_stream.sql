SELECT DISTINCT transaction_id, card_no, transaction_time, comment,
       CAST(CAST(value AS HUGEINT) AS DECIMAL(28,2)) AS value,
       strftime(transaction_time, '%Y-%m-%d') AS partition_date,
       CASE WHEN CAST(transaction_time AS DATE) BETWEEN DATE '2024-01-14' AND DATE '2024-01-17' THEN 'backfill'
            WHEN loaded_at < TIMESTAMP '2024-01-16' THEN 'batch' ELSE 'stream' END AS writer
FROM txns
