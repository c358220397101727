WITH exports AS (
    SELECT e AS export_time
    FROM generate_series(TIMESTAMP '2024-01-01 00:20:00', TIMESTAMP '2024-01-31 23:20:00',
                         INTERVAL 1 HOUR) AS s(e)
), m AS (
    SELECT written_at, entry_id, date_trunc('second', CASE
        WHEN regexp_full_match(trim(value), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
        THEN try_strptime(replace(trim(value), 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
    END) AS bound
    FROM markers WHERE name = 'max_transaction_time'
), eb AS (
    SELECT e.export_time,
           (SELECT m.bound FROM m WHERE m.written_at <= e.export_time
            ORDER BY m.written_at DESC, m.entry_id DESC LIMIT 1) AS bound
    FROM exports e
), t AS (
    SELECT DISTINCT transaction_id, loaded_at, transaction_time FROM txns
    WHERE loaded_at <= TIMESTAMP '2024-01-31 23:20:00'
), inc AS (
    SELECT t.transaction_id, eb.export_time
    FROM t JOIN eb ON eb.export_time >= t.loaded_at
     AND (eb.bound IS NULL OR t.transaction_time >= eb.bound)
)
SELECT t.transaction_id, t.loaded_at, count(inc.export_time) AS times_exported,
       min(inc.export_time) AS first_export
FROM t LEFT JOIN inc ON t.transaction_id = inc.transaction_id
GROUP BY t.transaction_id, t.loaded_at
