-- placed: the dump's trimmed lines inside records, with their record and the rule that claims them.
trimmed AS (
    SELECT file_no, line_no,
           regexp_replace(line_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS body
    FROM dump_lines
),
placed AS MATERIALIZED (
    SELECT *,
           coalesce(
               nullif(regexp_extract(
                   body, '^((Id|ASIN|title|group|salesrank|similar|categories|reviews):|\|)'), ''),
               CASE WHEN body LIKE '%cutomer%' AND body LIKE '%helpful%' THEN 'review' END
           ) AS kind,
           count(*) FILTER (body LIKE 'Id:%')
               OVER (PARTITION BY file_no ORDER BY line_no) AS record_no
    FROM trimmed
    QUALIFY record_no > 0
)
