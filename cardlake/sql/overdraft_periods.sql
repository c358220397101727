WITH t AS (
    SELECT DISTINCT transaction_id, card_no, value, loaded_at FROM txns
), idx AS (
    SELECT card_no, count(*) AS n_cards, max(valid_until) AS valid_until
    FROM cards WHERE card_no IS NOT NULL GROUP BY card_no
), posted AS (
    SELECT t.card_no, t.loaded_at, sum(CAST(CAST(t.value AS HUGEINT) AS DECIMAL(28,2))) AS posted
    FROM t JOIN idx ON t.card_no = idx.card_no
    WHERE t.value IS NOT NULL AND idx.n_cards = 1 AND idx.valid_until > t.loaded_at
    GROUP BY t.card_no, t.loaded_at
), steps AS (
    SELECT card_id, NULL AS moment, CAST(CAST(amount AS HUGEINT) AS DECIMAL(38,2)) AS change FROM cards
    UNION ALL
    SELECT c.card_id, p.loaded_at, CAST(p.posted AS DECIMAL(38,2)) FROM posted p JOIN cards c ON c.card_no = p.card_no
), balances AS (
    SELECT card_id, moment, sum(change) OVER (PARTITION BY card_id ORDER BY moment NULLS FIRST) AS balance FROM steps
), runs AS (
    SELECT *, count(*) FILTER (balance >= 0) OVER (PARTITION BY card_id ORDER BY moment NULLS FIRST) AS run FROM balances
), periods AS (
    SELECT card_id, run, min(moment) FILTER (balance < 0) AS first_at, bool_or(moment IS NULL AND balance < 0) AS from_start,
           min(balance) AS lowest
    FROM runs WHERE balance < 0 GROUP BY card_id, run
)
SELECT p.card_id, CAST(row_number() OVER (PARTITION BY p.card_id ORDER BY p.run) AS INTEGER) AS period,
       CASE WHEN p.from_start THEN NULL ELSE p.first_at END AS started_at, e.moment AS ended_at,
       CAST(p.lowest AS DECIMAL(38,2)) AS lowest
FROM periods p LEFT JOIN runs e ON e.card_id = p.card_id AND e.run = p.run + 1 AND e.balance >= 0
