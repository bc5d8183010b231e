-- walk: each category and every category at or above it, until one would be visited twice.
walk(id_category, reached, father, distance, visited, full_path) AS (
    SELECT id_category, id_category, id_category_father, 0, [id_category],
           concat('|', category_name, '[', id_category, ']')
    FROM categories
    UNION ALL
    SELECT walk.id_category, up.id_category, up.id_category_father, distance + 1,
           list_append(visited, up.id_category),
           concat('|', up.category_name, '[', up.id_category, ']', full_path)
    FROM walk JOIN categories up ON up.id_category = father
    WHERE NOT list_contains(visited, up.id_category)
)
