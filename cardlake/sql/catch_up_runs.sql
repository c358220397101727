WITH t AS (
    SELECT DISTINCT transaction_id, card_no, value, loaded_at FROM txns
    WHERE CAST(loaded_at AS DATE) = DATE '2024-01-20'
), idx AS (
    SELECT card_no, count(*) AS n_cards, max(valid_until) AS valid_until
    FROM cards WHERE card_no IS NOT NULL GROUP BY card_no
), judged AS (
    SELECT t.*, t.value IS NOT NULL AND coalesce(idx.n_cards = 1 AND idx.valid_until > t.loaded_at, false) AS accepted
    FROM t LEFT JOIN idx ON t.card_no = idx.card_no
)
SELECT loaded_at, count(*) AS n_transactions, count(*) FILTER (accepted) AS n_posted,
       count(DISTINCT card_no) FILTER (accepted) AS n_cards,
       CAST(coalesce(sum(CAST(CAST(value AS HUGEINT) AS DECIMAL(28,2))) FILTER (accepted), 0) AS DECIMAL(38,2))
           AS posted_value
FROM judged GROUP BY loaded_at
