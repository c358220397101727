WITH t AS (
    SELECT DISTINCT transaction_id, card_no, value, loaded_at FROM txns
    WHERE loaded_at <= TIMESTAMP '2024-01-15 00:00:00'
), idx AS (
    SELECT card_no, count(*) AS n_cards, max(valid_until) AS valid_until
    FROM cards WHERE card_no IS NOT NULL GROUP BY card_no
), acc AS (
    SELECT t.card_no, sum(CAST(CAST(t.value AS HUGEINT) AS DECIMAL(28,2))) AS posted,
           count(*) AS n, max(t.loaded_at) AS last_batch
    FROM t JOIN idx ON t.card_no = idx.card_no
    WHERE t.value IS NOT NULL AND idx.n_cards = 1 AND idx.valid_until > t.loaded_at
    GROUP BY t.card_no
)
SELECT c.card_id, c.card_no,
       CAST(CAST(CAST(c.amount AS HUGEINT) AS DECIMAL(28,2)) + COALESCE(acc.posted, 0)
            AS DECIMAL(38,2)) AS amount,
       CAST(COALESCE(acc.n, 0) AS BIGINT) AS n_posted,
       COALESCE(acc.last_batch, c.last_used_on) AS last_used_on
FROM cards c LEFT JOIN acc ON c.card_no = acc.card_no
