SELECT 'people' AS dataset, 'customer_id' AS column_name, customer_id AS value, count(*) AS n_rows
FROM people WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'people', 'id_code', CAST(id_code AS VARCHAR), count(*)
FROM people WHERE id_code IS NOT NULL GROUP BY id_code HAVING count(*) > 1
UNION ALL
SELECT 'cards', 'card_id', card_id, count(*)
FROM cards WHERE card_id IS NOT NULL GROUP BY card_id HAVING count(*) > 1
UNION ALL
SELECT 'cards', 'card_no', card_no, count(*)
FROM cards WHERE card_no IS NOT NULL GROUP BY card_no HAVING count(*) > 1
UNION ALL
SELECT 'transactions', 'transaction_id', transaction_id, count(*)
FROM txns WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
