SELECT customer_id::VARCHAR AS customer_code, ext_no,
       if(regexp_full_match(ext_no, '\s*[-+]?[0-9]+\s*'), try_cast(ext_no AS BIGINT), NULL)
           AS house_number
FROM shoppers
