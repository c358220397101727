WITH t AS (SELECT DISTINCT transaction_id, card_no, value FROM txns)
SELECT card_no, count(*) AS n_transactions, count(value) AS n_with_value,
       CAST(sum(CAST(CAST(value AS HUGEINT) AS DECIMAL(28,2))) AS DECIMAL(38,2)) AS net_value
FROM t GROUP BY card_no
