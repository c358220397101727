SELECT strftime(transaction_time, '%Y-%m-%d') AS partition_date,
       count(*) AS n_transactions,
       CAST(COALESCE(sum(CAST(CAST(value AS HUGEINT) AS DECIMAL(28,2))), 0) AS DECIMAL(38,2)) AS net_value
FROM txns
WHERE transaction_time >= TIMESTAMP '2024-01-24 12:00:00'
GROUP BY 1
