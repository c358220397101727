SELECT card_id, card_no, holder_id, valid_until
FROM cards
WHERE valid_until > TIMESTAMP '2024-02-01 00:00:00'
