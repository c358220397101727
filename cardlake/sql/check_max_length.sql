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
