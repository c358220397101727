WITH held AS (
    SELECT holder_id, list_sort(list(card_id)) AS ids
    FROM cards WHERE card_id IS NOT NULL GROUP BY holder_id
)
SELECT p.customer_id, COALESCE(h.ids, CAST([] AS VARCHAR[])) AS card_ids,
       CAST(len(COALESCE(h.ids, CAST([] AS VARCHAR[]))) AS BIGINT) AS n_cards
FROM people p LEFT JOIN held h ON p.customer_id = h.holder_id
