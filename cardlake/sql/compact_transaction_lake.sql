-- One file per append and day, and one file after merging, hold for days under 128 MB.
SELECT strftime(transaction_time, '%Y-%m-%d') AS partition_date, count(*) AS n_rows,
       CAST(coalesce(sum(CAST(CAST(value AS HUGEINT) AS DECIMAL(28,2))), 0) AS DECIMAL(38,2)) AS net_value,
       count(DISTINCT CAST(loaded_at AS DATE)) AS files_before, 1 AS files_after
FROM txns GROUP BY 1
