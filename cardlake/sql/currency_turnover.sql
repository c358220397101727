WITH t AS (
    SELECT DISTINCT transaction_id, card_no, strftime(transaction_time, '%Y-%m-%d') AS partition_date,
           CAST(CAST(value AS HUGEINT) AS DECIMAL(28,2)) AS value
    FROM txns
), c AS (
    SELECT card_no, upper(regexp_replace(max(currency), '^\s+|\s+$', '', 'g')) AS currency
    FROM cards WHERE card_no IS NOT NULL GROUP BY card_no HAVING count(*) = 1
)
SELECT t.partition_date, coalesce(c.currency, 'unknown') AS currency,
       count(*) AS n_transactions, count(DISTINCT t.card_no) AS n_cards,
       CAST(coalesce(sum(t.value) FILTER (WHERE t.value > 0), 0) AS DECIMAL(38,2)) AS credits,
       CAST(coalesce(sum(t.value) FILTER (WHERE t.value < 0), 0) AS DECIMAL(38,2)) AS debits
FROM t LEFT JOIN c ON t.card_no = c.card_no
GROUP BY ALL
