SELECT card_id, holder_id, card_no, currency, CAST(CAST(amount AS HUGEINT) AS DECIMAL(28,2)) AS amount,
       valid_until, created_on, last_used_on, strftime(created_on, '%Y-%m-%d') AS created_date
FROM cards
