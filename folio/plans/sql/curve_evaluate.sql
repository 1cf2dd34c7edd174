-- Every accepted curve at x = -5, -4, ..., 5.
WITH parsed AS (
  WITH t AS (
    SELECT line_id, group_id, coeffs, regexp_extract_all(coeffs, '\S+') AS toks FROM curve_lines
  ), c AS (
    SELECT *, toks[1] AS t1, toks[2] AS t2, toks[3] AS t3 FROM t
  ), v AS (
    SELECT *,
      list_bool_and(list_transform([t1, t2, t3], lambda x:
        regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?')
        OR regexp_full_match(lower(x), '[+-]?(nan|inf|infinity)'))) AS numeric,
      list_bool_and(list_transform([t1, t2, t3], lambda x:
        regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?')
        AND isfinite(TRY_CAST(regexp_replace(x, '[dDfF]$', '') AS DOUBLE)))) AS finite
    FROM c
  ), s AS (
    SELECT *, CASE WHEN coeffs IS NULL OR len(toks) < 3 THEN 'too_few'
                   WHEN NOT numeric THEN 'not_numeric'
                   WHEN NOT finite THEN 'not_finite' ELSE 'ok' END AS status
    FROM v
  )
  SELECT line_id, group_id,
         CASE WHEN status = 'ok' THEN TRY_CAST(regexp_replace(t1, '[dDfF]$', '') AS DOUBLE) + 0.0 END AS a,
         CASE WHEN status = 'ok' THEN TRY_CAST(regexp_replace(t2, '[dDfF]$', '') AS DOUBLE) + 0.0 END AS b,
         CASE WHEN status = 'ok' THEN TRY_CAST(regexp_replace(t3, '[dDfF]$', '') AS DOUBLE) + 0.0 END AS c,
         status
  FROM s
), ok AS (
  SELECT line_id, group_id, a, b, c FROM parsed WHERE status = 'ok'
)
SELECT line_id, g.x::DOUBLE AS x, a * g.x * g.x + b * g.x + c + 0.0 AS y
FROM ok, (SELECT unnest(range(-5, 6)) AS x) g
