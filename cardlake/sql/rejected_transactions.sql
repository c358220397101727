WITH t AS (
    SELECT DISTINCT transaction_id, card_no, value FROM txns
), idx AS (
    SELECT card_no, count(*) AS n_cards, max(valid_until) AS valid_until
    FROM cards WHERE card_no IS NOT NULL GROUP BY card_no
), r AS (
    SELECT t.transaction_id, t.card_no,
           CASE WHEN idx.n_cards IS NULL THEN 'unknown_card'
                WHEN idx.n_cards > 1 THEN 'ambiguous_card'
                WHEN idx.valid_until <= TIMESTAMP '2024-02-01 00:00:00' THEN 'expired_card'
                WHEN t.value IS NULL THEN 'null_value' END AS reason
    FROM t LEFT JOIN idx ON t.card_no = idx.card_no
)
SELECT transaction_id, card_no, reason FROM r WHERE reason IS NOT NULL
