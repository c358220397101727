SELECT transaction_id, card_no, transaction_time, comment, CAST(CAST(value AS HUGEINT) AS DECIMAL(28,2)) AS value,
       'unknown_card' AS rule
FROM txns t
WHERE NOT EXISTS (SELECT 1 FROM cards c WHERE c.card_no = t.card_no)
