SELECT transaction_id, card_no, transaction_time, comment, CAST(CAST(value AS HUGEINT) AS DECIMAL(28,2)) AS value
FROM txns
