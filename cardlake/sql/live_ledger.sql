WITH idx AS (
    SELECT card_no, count(*) AS n_cards, max(valid_until) AS valid_until
    FROM cards WHERE card_no IS NOT NULL GROUP BY card_no
), t AS (
    SELECT DISTINCT transaction_id, strftime(transaction_time, '%Y-%m-%d') AS partition_date,
           CAST(CAST(value AS HUGEINT) AS DECIMAL(28,2)) AS value,
           coalesce(value IS NOT NULL AND n_cards = 1 AND valid_until > loaded_at, false) AS posted
    FROM txns LEFT JOIN idx ON txns.card_no = idx.card_no
)
SELECT partition_date, count(*) AS n_exported, count(*) FILTER (WHERE posted) AS n_posted,
       count(*) FILTER (WHERE NOT posted) AS n_refused,
       CAST(coalesce(sum(value) FILTER (WHERE posted), 0) AS DECIMAL(38,2)) AS posted_value
FROM t GROUP BY 1
