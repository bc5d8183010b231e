WITH RECURSIVE {{category_walks}}
SELECT id_category,
       CASE WHEN father IS NULL THEN 'rooted' WHEN list_contains(visited, father) THEN 'loop'
            ELSE 'orphan' END AS status,
       if(father IS NULL, reached, NULL) AS id_root,
       if(father IS NULL, distance, NULL) AS depth,
       if(father IS NULL, walk.full_path, NULL) AS full_path
FROM walk QUALIFY distance = max(distance) OVER (PARTITION BY id_category)
