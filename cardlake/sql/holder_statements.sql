WITH c AS (
    SELECT card_id, card_no, holder_id, valid_until,
           coalesce(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), 'unknown') AS currency,
           CAST(CAST(amount AS HUGEINT) AS DECIMAL(28,2)) AS amount,
           count(*) OVER (PARTITION BY card_no) AS sharing
    FROM cards
), t AS (
    SELECT DISTINCT transaction_id, card_no, loaded_at, CAST(CAST(value AS HUGEINT) AS DECIMAL(28,2)) AS value
    FROM txns WHERE value IS NOT NULL
), posted AS (
    SELECT c.holder_id, c.currency, strftime(t.loaded_at, '%Y-%m') AS month, t.value
    FROM t JOIN c ON t.card_no = c.card_no
    WHERE c.sharing = 1 AND c.valid_until > t.loaded_at
      AND c.holder_id IN (SELECT customer_id FROM people)
), m AS (
    SELECT holder_id, currency, month, count(*) AS n_transactions,
           coalesce(sum(value) FILTER (WHERE value > 0), 0) AS credits,
           coalesce(sum(value) FILTER (WHERE value < 0), 0) AS debits
    FROM posted GROUP BY ALL
), o AS (
    SELECT m.*, coalesce((SELECT sum(amount) FROM c WHERE c.holder_id = m.holder_id AND c.currency = m.currency), 0)
           + coalesce((SELECT sum(p.value) FROM posted p WHERE p.holder_id = m.holder_id
                       AND p.currency = m.currency AND p.month < m.month), 0) AS opening
    FROM m
)
SELECT holder_id AS customer_id, currency, month, n_transactions, CAST(opening AS DECIMAL(38,2)) AS opening,
       CAST(credits AS DECIMAL(38,2)) AS credits, CAST(debits AS DECIMAL(38,2)) AS debits,
       CAST(opening + credits + debits AS DECIMAL(38,2)) AS closing
FROM o
