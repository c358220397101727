WITH nn AS (
SELECT 'people' AS dataset, customer_id AS row_key, c AS column_name, 'not_null' AS rule
FROM (
    SELECT customer_id, unnest([
        CASE WHEN customer_id IS NULL THEN 'customer_id' END,
        CASE WHEN id_code IS NULL THEN 'id_code' END,
        CASE WHEN name IS NULL THEN 'name' END,
        CASE WHEN surname IS NULL THEN 'surname' END,
        CASE WHEN language IS NULL THEN 'language' END,
        CASE WHEN city IS NULL THEN 'city' END,
        CASE WHEN phone IS NULL THEN 'phone' END,
        CASE WHEN birth_date IS NULL THEN 'birth_date' END]) AS c
    FROM people
) WHERE c IS NOT NULL
UNION ALL
SELECT 'cards', card_id, c, 'not_null'
FROM (
    SELECT card_id, unnest([
        CASE WHEN card_id IS NULL THEN 'card_id' END,
        CASE WHEN holder_id IS NULL THEN 'holder_id' END,
        CASE WHEN card_no IS NULL THEN 'card_no' END,
        CASE WHEN currency IS NULL THEN 'currency' END,
        CASE WHEN amount IS NULL THEN 'amount' END,
        CASE WHEN valid_until IS NULL THEN 'valid_until' END,
        CASE WHEN created_on IS NULL THEN 'created_on' END]) AS c
    FROM cards
) WHERE c IS NOT NULL
UNION ALL
SELECT DISTINCT 'transactions', transaction_id, c, 'not_null'
FROM (
    SELECT transaction_id, unnest([
        CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
        CASE WHEN card_no IS NULL THEN 'card_no' END,
        CASE WHEN transaction_time IS NULL THEN 'transaction_time' END]) AS c
    FROM txns
) WHERE c IS NOT NULL
), ml AS (
WITH p AS (
    SELECT customer_id AS row_key, unnest([
        {'c': 'customer_id', 'n': length(customer_id), 'w': 90},
        {'c': 'name', 'n': length(name), 'w': 90},
        {'c': 'second_name', 'n': length(second_name), 'w': 90},
        {'c': 'surname', 'n': length(surname), 'w': 30},
        {'c': 'language', 'n': length(language), 'w': 90},
        {'c': 'city', 'n': length(city), 'w': 90},
        {'c': 'phone', 'n': length(phone), 'w': 90}]) AS v
    FROM people
), c AS (
    SELECT card_id AS row_key, unnest([
        {'c': 'card_id', 'n': length(card_id), 'w': 90},
        {'c': 'holder_id', 'n': length(holder_id), 'w': 90},
        {'c': 'card_no', 'n': length(card_no), 'w': 30},
        {'c': 'currency', 'n': length(currency), 'w': 30}]) AS v
    FROM cards
), t AS (
    SELECT transaction_id AS row_key, unnest([
        {'c': 'transaction_id', 'n': length(transaction_id), 'w': 90},
        {'c': 'card_no', 'n': length(card_no), 'w': 30},
        {'c': 'comment', 'n': length(comment), 'w': 256}]) AS v
    FROM txns
)
SELECT 'people' AS dataset, row_key, v.c AS column_name, CAST(v.n AS INTEGER) AS length,
       'max_length' AS rule
FROM p WHERE v.n > v.w
UNION ALL
SELECT 'cards', row_key, v.c, CAST(v.n AS INTEGER), 'max_length' FROM c WHERE v.n > v.w
UNION ALL
SELECT DISTINCT 'transactions', row_key, v.c, CAST(v.n AS INTEGER), 'max_length'
FROM t WHERE v.n > v.w
), fk AS (
SELECT 'cards' AS dataset, card_id AS row_key, 'holder_id' AS column_name, 'foreign_key' AS rule
FROM cards c
WHERE holder_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM people p WHERE p.customer_id = c.holder_id)
UNION ALL
SELECT DISTINCT 'transactions', transaction_id, 'card_no', 'foreign_key'
FROM txns t
WHERE card_no IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cards c WHERE c.card_no = t.card_no)
), un AS (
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
)
SELECT dataset, row_key, rule, column_name FROM nn
UNION ALL SELECT dataset, row_key, rule, column_name FROM ml
UNION ALL SELECT dataset, row_key, rule, column_name FROM fk
UNION ALL SELECT dataset, value, 'unique', column_name FROM un
