WITH t AS (SELECT DISTINCT transaction_id, transaction_time, value FROM txns)
SELECT strftime(transaction_time, '%Y-%m-%d') AS partition_date, count(*) AS n_transactions,
       CAST(COALESCE(sum(CAST(CAST(value AS HUGEINT) AS DECIMAL(28,2))), 0) AS DECIMAL(38,2)) AS net_value,
       count(*) FILTER (WHERE value IS NULL) AS n_null_value
FROM t GROUP BY 1
