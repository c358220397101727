WITH t AS (
    SELECT DISTINCT transaction_id, card_no, transaction_time, comment, value FROM txns
), idx AS (
    SELECT card_no, count(*) AS n_cards, max(valid_until) AS valid_until
    FROM cards WHERE card_no IS NOT NULL GROUP BY card_no
)
SELECT t.transaction_id, t.card_no, t.transaction_time, t.comment,
       CAST(CAST(t.value AS HUGEINT) AS DECIMAL(28,2)) AS value
FROM t JOIN idx ON t.card_no = idx.card_no
WHERE t.value IS NOT NULL AND idx.n_cards = 1
  AND idx.valid_until > TIMESTAMP '2024-02-01 00:00:00'
