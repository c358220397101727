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
