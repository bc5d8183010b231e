WITH {{links}}
SELECT a.src AS id_product,
       row_number() OVER (PARTITION BY a.src ORDER BY count(*) DESC, b.dst)::INT AS pos,
       b.dst AS id_suggested, count(*) AS paths
FROM link a JOIN link b ON a.dst = b.src
WHERE b.dst <> a.src AND NOT EXISTS (FROM link c WHERE c.src = a.src AND c.dst = b.dst)
GROUP BY a.src, b.dst QUALIFY pos <= 5
