WITH cur AS (
    SELECT trim(value) AS v FROM markers WHERE name = 'max_created_on'
    ORDER BY run_id DESC, entry_id DESC LIMIT 1
), bound AS (
    SELECT date_trunc('second', CASE
        WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
        THEN try_strptime(replace(v, 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
    END) AS b FROM cur
)
SELECT card_id, holder_id, card_no, currency, CAST(CAST(amount AS HUGEINT) AS DECIMAL(28,2)) AS amount,
       valid_until, created_on, last_used_on, strftime(created_on, '%Y-%m-%d') AS created_date
FROM cards
WHERE (SELECT b FROM bound) IS NULL OR created_on >= (SELECT b FROM bound)
