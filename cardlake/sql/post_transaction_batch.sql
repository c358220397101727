WITH b AS (
    SELECT DISTINCT transaction_id, card_no, value, loaded_at FROM txns
    WHERE loaded_at = (SELECT max(loaded_at) FROM txns)
), idx AS (
    SELECT card_no, count(*) AS n_cards, max(valid_until) AS valid_until
    FROM cards WHERE card_no IS NOT NULL GROUP BY card_no
), acc AS (
    SELECT b.card_no, sum(CAST(CAST(b.value AS HUGEINT) AS DECIMAL(28,2))) AS posted, count(*) AS n_posted,
           max(b.loaded_at) AS as_of
    FROM b JOIN idx ON b.card_no = idx.card_no
    WHERE b.value IS NOT NULL AND idx.n_cards = 1 AND idx.valid_until > b.loaded_at
    GROUP BY b.card_no
)
SELECT c.card_id, c.card_no,
       CAST(CAST(CAST(c.amount AS HUGEINT) AS DECIMAL(28,2)) + acc.posted AS DECIMAL(38,2)) AS amount,
       acc.n_posted, acc.as_of AS last_used_on
FROM cards c JOIN acc ON c.card_no = acc.card_no
