WITH per AS (
    SELECT loaded_at, transaction_id, count(*) AS copies, min(transaction_time) AS t
    FROM txns GROUP BY loaded_at, transaction_id
)
SELECT loaded_at, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_transactions,
       min(t) AS earliest, max(t) AS latest,
       count(*) FILTER (WHERE t < loaded_at - INTERVAL 1 DAY) AS n_late
FROM per GROUP BY loaded_at
