cell AS MATERIALIZED (
    SELECT *,
           try_cast(regexp_extract(raw_text, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS as_id,
           try_cast(as_id AS INT) AS as_integer,
           try_cast(regexp_extract(raw_text, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE)
               AS as_number,
           CASE WHEN trim(raw_text, ' ') NOT LIKE '0000%' THEN try_cast(
               regexp_extract(raw_text, '^ *([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}) *$', 1) AS DATE)
           END AS as_date,
           CASE WHEN raw_text IS NULL THEN CASE WHEN required THEN 'missing' END
                WHEN length(raw_text) > max_length THEN 'too_long'
                WHEN (value_type = 'id' AND as_id IS NULL)
                  OR (value_type = 'integer' AND as_integer IS NULL)
                  OR (value_type = 'number' AND as_number IS NULL)
                  OR (value_type = 'date' AND as_date IS NULL) THEN 'unreadable'
           END AS problem
    FROM cut
)
