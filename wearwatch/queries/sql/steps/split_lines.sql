-- The raw lines with their fields and the numbers that these stand for.
SELECT *, regexp_extract_all(coalesce(line_text, ''), '[^ \t\n\v\f\r]+') AS fields,
       [if(regexp_full_match(field, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i)inf(inity)?)'),
           try_cast(field AS DOUBLE), NULL) FOR field IN fields] AS numbers,
       trunc(if(abs(numbers[1]) < 2 ** 53, numbers[1], NULL))::BIGINT AS engine_number,
       trunc(if(abs(numbers[2]) < 2 ** 53, numbers[2], NULL))::BIGINT AS cycle_number
FROM raw_lines
