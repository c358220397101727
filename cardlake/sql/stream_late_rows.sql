SELECT transaction_id, card_no, transaction_time, loaded_at,
       CAST(floor((epoch_us(loaded_at) - epoch_us(transaction_time)) / 1000000) AS BIGINT) AS delay_seconds,
       strftime(transaction_time, '%Y-%m-%d') AS partition_date
FROM txns
WHERE epoch_us(loaded_at) - epoch_us(transaction_time) > 86400000000
