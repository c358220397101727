WITH c AS (
    SELECT * FROM cards WHERE created_on <= TIMESTAMP '2024-01-31 23:20:00'
), numbers AS (
    SELECT card_no FROM c GROUP BY card_no HAVING count(*) = 1
), t AS (
    SELECT DISTINCT transaction_id, card_no, transaction_time, value FROM txns
    WHERE loaded_at <= TIMESTAMP '2024-01-31 23:20:00' AND value IS NOT NULL
), p AS (
    SELECT card_no, sum(CAST(CAST(value AS HUGEINT) AS DECIMAL(28,2))) AS posted, max(transaction_time) AS used
    FROM t JOIN numbers USING (card_no) GROUP BY card_no
)
SELECT c.card_id, c.holder_id, c.card_no, c.currency, CAST(coalesce(p.posted, 0) AS DECIMAL(38,2)) AS amount,
       c.valid_until, c.created_on, p.used AS last_used_on
FROM c LEFT JOIN p ON p.card_no = c.card_no
