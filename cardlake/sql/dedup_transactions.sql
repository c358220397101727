SELECT transaction_id, any_value(card_no) AS card_no, any_value(transaction_time) AS transaction_time,
       any_value(comment) AS comment, CAST(CAST(any_value(value) AS HUGEINT) AS DECIMAL(28,2)) AS value,
       any_value(loaded_at) AS loaded_at, count(*) AS n_copies
FROM txns GROUP BY transaction_id
