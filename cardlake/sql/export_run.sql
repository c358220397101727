WITH cur AS (
    SELECT name, trim(value) AS v FROM markers
    WHERE name IN ('max_transaction_time', 'max_created_on')
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY run_id DESC, entry_id DESC) = 1
), bound AS (
    SELECT name, date_trunc('second', CASE
        WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
        THEN try_strptime(replace(v, 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
    END) AS b FROM cur
), cb AS (SELECT (SELECT b FROM bound WHERE name = 'max_created_on') AS b),
   tb AS (SELECT (SELECT b FROM bound WHERE name = 'max_transaction_time') AS b)
SELECT 'cards' AS dataset, (SELECT count(*) FROM cards) AS rows_loaded,
       count(*) AS rows_selected, count(DISTINCT strftime(created_on, '%Y-%m-%d')) AS partitions
FROM cards
WHERE (SELECT b FROM cb) IS NULL OR created_on >= (SELECT b FROM cb)
UNION ALL
SELECT 'transactions', (SELECT count(*) FROM txns),
       count(*), count(DISTINCT strftime(transaction_time, '%Y-%m-%d'))
FROM txns
WHERE (SELECT b FROM tb) IS NULL OR transaction_time >= (SELECT b FROM tb)
