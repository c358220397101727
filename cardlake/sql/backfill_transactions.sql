SELECT DISTINCT transaction_id, card_no, transaction_time, comment,
       CAST(CAST(value AS HUGEINT) AS DECIMAL(28,2)) AS value, strftime(transaction_time, '%Y-%m-%d') AS partition_date
FROM txns
WHERE strftime(transaction_time, '%Y-%m-%d') BETWEEN '2024-01-24' AND '2024-01-31'
