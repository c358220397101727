WITH t AS (
    SELECT DISTINCT transaction_id, card_no, value, loaded_at,
           CAST(loaded_at AS DATE) = DATE '2024-01-15' AS undone FROM txns
), numbers AS (
    SELECT card_no FROM cards GROUP BY card_no HAVING count(*) = 1
), p AS (
    SELECT c.card_id, count(*) FILTER (undone) AS n_undone,
           sum(CAST(CAST(t.value AS HUGEINT) AS DECIMAL(28,2))) FILTER (undone) AS undone_value,
           sum(CAST(CAST(t.value AS HUGEINT) AS DECIMAL(28,2))) FILTER (NOT undone) AS kept,
           max(t.loaded_at) FILTER (NOT undone) AS used
    FROM t JOIN cards c ON c.card_no = t.card_no JOIN numbers n ON n.card_no = t.card_no
    WHERE t.value IS NOT NULL AND c.valid_until > t.loaded_at GROUP BY c.card_id
)
SELECT p.card_id, p.n_undone, CAST(p.undone_value AS DECIMAL(38,2)) AS undone_value,
       CAST(CAST(CAST(c.amount AS HUGEINT) AS DECIMAL(28,2)) + coalesce(p.kept, 0) AS DECIMAL(38,2)) AS amount,
       coalesce(p.used, c.last_used_on) AS last_used_on
FROM p JOIN cards c ON c.card_id = p.card_id WHERE p.n_undone > 0
