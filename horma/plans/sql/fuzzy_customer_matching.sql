WITH people AS (
    SELECT customer_id, birth_date,
           lower(strip_accents(array_to_string(
               [trim(x, ' ') FOR x IN [first_name, surname1, surname2] IF trim(x, ' ') <> ''], ' '
           ))) AS name
    FROM shoppers
    WHERE birth_date <> DATE '1900-01-01' AND name <> ''
), pairs AS (
    -- levenshtein counts bytes, so each character of a pair first gets a one-byte stand-in.
    SELECT a.customer_id, b.customer_id AS other_id,
           list_distinct(string_split(a.name || b.name, '')) AS alphabet,
           [array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(n, '')], '')
            FOR n IN [a.name, b.name]] AS coded
    FROM people AS a JOIN people AS b ON a.birth_date = b.birth_date
        AND a.customer_id < b.customer_id
)
SELECT customer_id, other_id, levenshtein(coded[1], coded[2])::INT AS distance
FROM pairs WHERE distance <= 2
