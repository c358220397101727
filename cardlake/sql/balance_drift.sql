WITH t AS (
    SELECT DISTINCT transaction_id, card_no, value FROM txns
), logged AS (
    SELECT card_no, sum(CAST(CAST(value AS HUGEINT) AS DECIMAL(28,2))) AS s FROM t GROUP BY card_no
), uniq AS (
    SELECT card_no FROM cards WHERE card_no IS NOT NULL GROUP BY card_no HAVING count(*) = 1
), x AS (
    SELECT c.card_id, c.card_no, CAST(CAST(CAST(c.amount AS HUGEINT) AS DECIMAL(28,2)) AS DECIMAL(38,2)) AS amount,
           CAST(COALESCE(l.s, 0) AS DECIMAL(38,2)) AS logged
    FROM cards c JOIN uniq u ON c.card_no = u.card_no LEFT JOIN logged l ON c.card_no = l.card_no
)
SELECT card_id, card_no, amount, logged, CAST(amount - logged AS DECIMAL(38,2)) AS drift
FROM x WHERE amount <> logged
