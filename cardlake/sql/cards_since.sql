SELECT card_id, holder_id, card_no, currency, CAST(CAST(amount AS HUGEINT) AS DECIMAL(28,2)) AS amount,
       valid_until, created_on, last_used_on
FROM cards
WHERE created_on >= TIMESTAMP '2023-12-24 12:00:00'
