SELECT customer_id, id_code, name, second_name, surname, language, city, phone, birth_date
FROM people
