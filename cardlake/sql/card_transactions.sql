WITH t AS (SELECT DISTINCT transaction_id, card_no, transaction_time, value FROM txns)
SELECT c.card_id, c.card_no, t.transaction_id, t.transaction_time,
       CAST(CAST(t.value AS HUGEINT) AS DECIMAL(28,2)) AS value
FROM cards c LEFT JOIN t ON c.card_no = t.card_no
