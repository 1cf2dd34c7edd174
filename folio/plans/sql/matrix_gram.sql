-- Transpose-times-matrix of every valid entry-form matrix.
WITH d AS (SELECT DISTINCT matrix_id, i, j, coalesce(v, 0.0) + 0.0 AS v FROM matrix_cells),
bad AS (SELECT DISTINCT matrix_id FROM d GROUP BY matrix_id, i, j HAVING count(*) > 1),
a AS (SELECT * FROM d WHERE matrix_id NOT IN (SELECT matrix_id FROM bad) AND v <> 0)
SELECT x.matrix_id, x.j AS p, y.j AS q, sum(x.v * y.v) + 0.0 AS v
FROM a x JOIN a y ON x.matrix_id = y.matrix_id AND x.i = y.i
GROUP BY x.matrix_id, x.j, y.j
HAVING sum(x.v * y.v) <> 0
