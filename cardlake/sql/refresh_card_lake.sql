SELECT card_id, holder_id, card_no, currency, CAST(CAST(amount AS HUGEINT) AS DECIMAL(28,2)) AS amount,
       valid_until, created_on, last_used_on, strftime(created_on, '%Y-%m-%d') AS created_date,
       CASE WHEN created_on >= TIMESTAMP '2024-01-31 23:00:00' THEN 'inserted'
            WHEN amount IS DISTINCT FROM 0 OR last_used_on IS NOT NULL THEN 'updated'
            ELSE 'unchanged' END AS change
FROM cards
