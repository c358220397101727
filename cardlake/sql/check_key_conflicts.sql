WITH np AS (SELECT DISTINCT * FROM new_people), nc AS (SELECT DISTINCT * FROM new_cards)
SELECT 'new_people' AS dataset, 'customer_id' AS column_name, customer_id AS value,
       count(*) AS n_rows
FROM np WHERE customer_id IN (SELECT customer_id FROM people) GROUP BY customer_id
UNION ALL
SELECT 'new_people', 'id_code', CAST(id_code AS VARCHAR), count(*)
FROM np WHERE id_code IN (SELECT id_code FROM people) GROUP BY id_code
UNION ALL
SELECT 'new_cards', 'card_id', card_id, count(*)
FROM nc WHERE card_id IN (SELECT card_id FROM cards) GROUP BY card_id
UNION ALL
SELECT 'new_cards', 'card_no', card_no, count(*)
FROM nc WHERE card_no IN (SELECT card_no FROM cards) GROUP BY card_no
