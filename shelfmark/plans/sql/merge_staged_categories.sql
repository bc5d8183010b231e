WITH RECURSIVE candidate AS (
    FROM staged_categories ANTI JOIN categories USING (id_category)
    WHERE id_category IS NOT NULL AND coalesce(length(category_name), 0) <= 100
    QUALIFY row_no = min(row_no) OVER (PARTITION BY id_category)
),
hanging(id_category) AS (
    SELECT id_category FROM candidate
    WHERE id_category_father NOT IN (
        SELECT id_category FROM categories UNION SELECT id_category FROM candidate)
    UNION
    SELECT child.id_category
    FROM candidate child JOIN hanging ON child.id_category_father = hanging.id_category
)
SELECT *, false AS inserted FROM categories
UNION ALL
SELECT * EXCLUDE (row_no), true FROM candidate ANTI JOIN hanging USING (id_category)
