WITH t AS (
    SELECT DISTINCT transaction_id, card_no, transaction_time, comment, value FROM txns
), idx AS (
    SELECT card_no, count(*) AS n_cards FROM cards WHERE card_no IS NOT NULL GROUP BY card_no
), r AS (
    SELECT t.*, CASE
        WHEN t.transaction_id IS NULL OR t.card_no IS NULL OR t.transaction_time IS NULL
            THEN 'not_null'
        WHEN length(t.card_no) > 30 OR length(t.comment) > 256 THEN 'max_length'
        WHEN idx.n_cards IS NULL THEN 'unknown_card'
        WHEN idx.n_cards > 1 THEN 'ambiguous_card' END AS rule
    FROM t LEFT JOIN idx ON t.card_no = idx.card_no
)
SELECT transaction_id, card_no, transaction_time, comment, CAST(CAST(value AS HUGEINT) AS DECIMAL(28,2)) AS value,
       rule
FROM r WHERE rule IS NOT NULL
