SELECT min(created_on) AS batch_start, count(*) AS batch_rows,
       count(DISTINCT card_id) AS distinct_cards
FROM new_cards
