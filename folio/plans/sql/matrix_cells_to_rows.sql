-- Every valid entry-form matrix as dense rows, absent cells filled with zero.
WITH d AS (SELECT DISTINCT matrix_id, i, j, coalesce(v, 0.0) + 0.0 AS v FROM matrix_cells),
shape AS (
  SELECT matrix_id, max(i) + 1 AS n_rows, max(j) + 1 AS n_cols, max(values) AS most
  FROM (SELECT matrix_id, i, j, count(*) AS values FROM d GROUP BY matrix_id, i, j) GROUP BY matrix_id
), ok AS (SELECT matrix_id, n_rows, n_cols FROM shape WHERE most = 1),
all_rows AS (SELECT matrix_id, n_cols, unnest(range(n_rows)) AS i FROM ok),
per_row AS (SELECT matrix_id, i, map_from_entries(list({'k': j, 'v': v})) AS m FROM d
            WHERE matrix_id IN (SELECT matrix_id FROM ok) GROUP BY matrix_id, i)
SELECT a.matrix_id, a.i::BIGINT AS i,
       list_transform(range(a.n_cols), lambda j: coalesce(p.m[j], 0.0)) AS vals
FROM all_rows a LEFT JOIN per_row p ON p.matrix_id = a.matrix_id AND p.i = a.i
