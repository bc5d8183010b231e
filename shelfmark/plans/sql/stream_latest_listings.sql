SELECT id_product, row_no AS last_row_no, title, salesrank, avg_rating,
       count(*) OVER listing AS sightings,
       min(salesrank) FILTER (salesrank >= 1) OVER listing AS best_salesrank
FROM staged_product
WINDOW listing AS (PARTITION BY id_product)
QUALIFY row_no = max(row_no) OVER listing
