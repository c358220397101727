WITH np AS (SELECT DISTINCT * FROM new_people), nc AS (SELECT DISTINCT * FROM new_cards),
ok_people AS (
    SELECT np.* FROM np
    WHERE customer_id IS NOT NULL AND id_code IS NOT NULL AND name IS NOT NULL
      AND surname IS NOT NULL AND language IS NOT NULL AND city IS NOT NULL
      AND phone IS NOT NULL AND birth_date IS NOT NULL
      AND COALESCE(length(surname) <= 30, TRUE)
      AND COALESCE(length(customer_id) <= 90 AND length(name) <= 90 AND length(language) <= 90
                   AND length(city) <= 90 AND length(phone) <= 90, TRUE)
      AND COALESCE(length(second_name) <= 90, TRUE)
      AND customer_id NOT IN (SELECT customer_id FROM people WHERE customer_id IS NOT NULL)
      AND id_code NOT IN (SELECT id_code FROM people WHERE id_code IS NOT NULL)
      AND customer_id IN (SELECT customer_id FROM np GROUP BY customer_id HAVING count(*) = 1)
      AND id_code IN (SELECT id_code FROM np GROUP BY id_code HAVING count(*) = 1)
)
SELECT card_id, holder_id, card_no, currency,
       COALESCE(CAST(CAST(amount AS HUGEINT) AS DECIMAL(28,2)), CAST(0 AS DECIMAL(28,2))) AS amount,
       valid_until, created_on, last_used_on
FROM nc
WHERE card_id IS NOT NULL AND holder_id IS NOT NULL AND card_no IS NOT NULL
  AND currency IS NOT NULL AND valid_until IS NOT NULL AND created_on IS NOT NULL
  AND length(card_no) <= 30 AND length(currency) <= 30
  AND card_id NOT IN (SELECT card_id FROM cards WHERE card_id IS NOT NULL)
  AND card_no NOT IN (SELECT card_no FROM cards WHERE card_no IS NOT NULL)
  AND card_id IN (SELECT card_id FROM nc GROUP BY card_id HAVING count(*) = 1)
  AND card_no IN (SELECT card_no FROM nc GROUP BY card_no HAVING count(*) = 1)
  AND (holder_id IN (SELECT customer_id FROM people)
       OR holder_id IN (SELECT customer_id FROM ok_people))
