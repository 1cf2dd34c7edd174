-- Every valid row-form matrix in entry form, zeros kept.
WITH s AS (
  SELECT matrix_id, count(*) AS n_rows, max(len(vals)) AS widest, min(len(vals)) AS narrowest,
         bool_or(list_contains(list_transform(vals, lambda x: x IS NULL), true)) AS nulls,
         count(DISTINCT i) AS distinct_i, min(i) AS min_i, max(i) AS max_i
  FROM matrix_rows GROUP BY matrix_id
), ok AS (
  SELECT matrix_id FROM s
  WHERE NOT nulls AND widest = narrowest AND distinct_i = n_rows AND min_i = 0 AND max_i = n_rows - 1
)
SELECT r.matrix_id, r.i, (g.j - 1)::BIGINT AS j, r.vals[g.j] AS v
FROM matrix_rows r JOIN ok USING (matrix_id), LATERAL (SELECT unnest(range(1, len(r.vals) + 1)) AS j) g
