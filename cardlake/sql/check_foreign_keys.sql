SELECT 'cards' AS dataset, card_id AS row_key, 'holder_id' AS column_name, 'foreign_key' AS rule
FROM cards c
WHERE holder_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM people p WHERE p.customer_id = c.holder_id)
UNION ALL
SELECT DISTINCT 'transactions', transaction_id, 'card_no', 'foreign_key'
FROM txns t
WHERE card_no IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cards c WHERE c.card_no = t.card_no)
