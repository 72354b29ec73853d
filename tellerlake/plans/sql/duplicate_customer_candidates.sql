-- DuckDB measures bytes, so each pair's code points are first numbered within the pair's own alphabet.
WITH people AS (
    SELECT customer_id, dob, regexp_extract_all(trim(name, ' '), '(?s).') AS letters
    FROM scd1_customers
    WHERE len(letters) > 0
), pairs AS (
    SELECT a.customer_id, b.customer_id AS other_customer_id, a.dob, a.letters AS one, b.letters AS other,
           list_distinct(a.letters || b.letters) AS alphabet
    FROM people a JOIN people b ON a.dob = b.dob AND a.customer_id < b.customer_id
)
SELECT customer_id, other_customer_id, dob,
       levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN one], ''),
                   array_to_string([chr(list_position(alphabet, c)) FOR c IN other], ''))::INT AS name_distance
FROM pairs
WHERE name_distance <= 2
