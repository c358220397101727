SELECT card_id, holder_id, card_no, currency,
       COALESCE(CAST(CAST(amount AS HUGEINT) AS DECIMAL(28,2)), CAST(0 AS DECIMAL(28,2))) AS amount,
       valid_until, created_on, CAST(NULL AS TIMESTAMP) AS last_used_on
FROM new_cards
