WITH sighting AS (
    SELECT *, (asin, title, prod_group, total_review, salesrank, avg_rating) AS listing
    FROM (SELECT CAST(NULL AS BIGINT) AS row_no, * FROM product UNION ALL BY NAME FROM staged_product)
),
compared AS (
    SELECT *, listing IS DISTINCT FROM
              lag(listing) OVER (PARTITION BY id_product ORDER BY row_no NULLS FIRST) AS opens
    FROM sighting
),
numbered AS (
    SELECT *, count(*) FILTER (opens)
              OVER (PARTITION BY id_product ORDER BY row_no NULLS FIRST) AS version_no
    FROM compared
),
counted AS (SELECT *, count(*) OVER (PARTITION BY id_product, version_no) AS sightings FROM numbered)
SELECT id_product, version_no, asin, title, prod_group, total_review, salesrank, avg_rating,
       row_no AS valid_from,
       lead(row_no) OVER (PARTITION BY id_product ORDER BY version_no) AS valid_to, sightings
FROM counted WHERE opens
