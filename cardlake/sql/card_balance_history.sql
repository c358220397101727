WITH t AS (
    SELECT DISTINCT transaction_id, card_no, value, loaded_at FROM txns
), idx AS (
    SELECT card_no, count(*) AS n_cards, max(valid_until) AS valid_until
    FROM cards WHERE card_no IS NOT NULL GROUP BY card_no
), per_batch AS (
    SELECT t.card_no, t.loaded_at, sum(CAST(CAST(t.value AS HUGEINT) AS DECIMAL(28,2))) AS posted,
           count(*) AS n
    FROM t JOIN idx ON t.card_no = idx.card_no
    WHERE t.value IS NOT NULL AND idx.n_cards = 1 AND idx.valid_until > t.loaded_at
    GROUP BY t.card_no, t.loaded_at
)
SELECT c.card_id, p.loaded_at AS as_of,
       CAST(CAST(CAST(c.amount AS HUGEINT) AS DECIMAL(28,2))
            + sum(p.posted) OVER (PARTITION BY c.card_id ORDER BY p.loaded_at
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS amount,
       CAST(sum(p.n) OVER (PARTITION BY c.card_id ORDER BY p.loaded_at
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS n_posted
FROM per_batch p JOIN cards c ON c.card_no = p.card_no
