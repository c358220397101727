WITH t AS (
    SELECT DISTINCT transaction_id, card_no, transaction_time, CAST(CAST(value AS HUGEINT) AS DECIMAL(28,2)) AS value
    FROM txns WHERE value IS NOT NULL
), h AS (
    SELECT *, count(*) OVER earlier AS n_earlier, quantile_disc(abs(value), 0.5) OVER earlier AS typical
    FROM t
    WINDOW earlier AS (PARTITION BY card_no ORDER BY transaction_time
                       RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT transaction_id, card_no, transaction_time, value, n_earlier, CAST(typical AS DECIMAL(28,2)) AS typical
FROM h WHERE n_earlier >= 10 AND CAST(abs(value) AS DECIMAL(38,2)) > 10000 * CAST(typical AS DECIMAL(33,2))
