WITH cur AS (
    SELECT name, entry_id, run_id, value FROM markers
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY run_id DESC, entry_id DESC) = 1
), parsed AS (
    SELECT *, CASE
        WHEN regexp_full_match(trim(value), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
        THEN try_strptime(replace(trim(value), 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
    END AS marker FROM cur
)
SELECT name, entry_id, run_id, value, marker, date_trunc('second', marker) AS bound FROM parsed
