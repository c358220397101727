WITH cur AS (
    SELECT trim(value) AS v FROM markers WHERE name = 'max_transaction_time'
    ORDER BY run_id DESC, entry_id DESC LIMIT 1
), bound AS (
    SELECT date_trunc('second', CASE
        WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
        THEN try_strptime(replace(v, 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
    END) AS b FROM cur
)
SELECT transaction_id, card_no, transaction_time, comment, CAST(CAST(value AS HUGEINT) AS DECIMAL(28,2)) AS value,
       strftime(transaction_time, '%Y-%m-%d') AS partition_date
FROM txns
WHERE (SELECT b FROM bound) IS NULL OR transaction_time >= (SELECT b FROM bound)
