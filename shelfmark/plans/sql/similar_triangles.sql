WITH {{links}},
edge AS (FROM link UNION SELECT dst, src FROM link),
corner AS (
    SELECT unnest([a.src, a.dst, b.dst]) AS node
    FROM edge a JOIN edge b ON a.dst = b.src JOIN edge c ON c.src = a.src AND c.dst = b.dst
    WHERE a.src < a.dst AND b.src < b.dst
),
counted AS (
    SELECT id_product, (SELECT count(*) FROM edge WHERE src = id_product) AS neighbours,
           (SELECT count(*) FROM corner WHERE node = id_product) AS triangles
    FROM product
)
SELECT *, if(neighbours < 2, 0, triangles / (neighbours * (neighbours - 1) / 2)) AS clustering_share
FROM counted
