WITH {{dump}}
SELECT id_category,
       first(category_name ORDER BY file_no, line_no, depth) AS category_name,
       first(id_category_father ORDER BY file_no, line_no, depth) AS id_category_father,
       count(DISTINCT (n.category_name, n.id_category_father)) AS variants
FROM linked_node n GROUP BY id_category
