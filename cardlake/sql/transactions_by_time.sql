WITH t AS (SELECT DISTINCT transaction_id, card_no, transaction_time, comment, value FROM txns)
SELECT transaction_id, card_no, transaction_time, comment, CAST(CAST(value AS HUGEINT) AS DECIMAL(28,2)) AS value,
       row_number() OVER (ORDER BY transaction_time, transaction_id) AS position
FROM t
