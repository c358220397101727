WITH t AS (
    SELECT DISTINCT transaction_id, card_no, value FROM txns
), idx AS (
    SELECT card_no, count(*) AS n_cards, max(valid_until) AS valid_until
    FROM cards WHERE card_no IS NOT NULL GROUP BY card_no
), acc AS (
    SELECT t.card_no, sum(CAST(CAST(t.value AS HUGEINT) AS DECIMAL(28,2))) AS posted
    FROM t JOIN idx ON t.card_no = idx.card_no
    WHERE t.value IS NOT NULL AND idx.n_cards = 1
      AND idx.valid_until > TIMESTAMP '2024-02-01 00:00:00'
    GROUP BY t.card_no
)
SELECT c.card_id, CAST(CAST(CAST(c.amount AS HUGEINT) AS DECIMAL(28,2)) + acc.posted AS DECIMAL(38,2)) AS amount,
       TIMESTAMP '2024-02-01 00:00:00' AS last_used_on
FROM cards c JOIN acc ON c.card_no = acc.card_no
