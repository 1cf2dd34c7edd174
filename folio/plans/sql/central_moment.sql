-- Central moments of orders 2 to 6. A mean rounded to a double can be off by
-- half a unit in the last place, which matters far from zero, so deviations
-- from the rounded mean are re-centred by their own (accurately summed) mean.
WITH m0 AS (
  SELECT sample_id, count(value) AS n, fsum(value) / nullif(count(value), 0) AS mu0,
         min(value) = max(value) AS flat
  FROM observations GROUP BY sample_id
), m AS (
  SELECT m0.sample_id, m0.n, m0.mu0, m0.flat, fsum(o.value - m0.mu0) / nullif(m0.n, 0) AS s1
  FROM m0 LEFT JOIN observations o ON o.sample_id = m0.sample_id AND o.value IS NOT NULL
  GROUP BY m0.sample_id, m0.n, m0.mu0, m0.flat
), ks AS (SELECT unnest([2, 3, 4, 5, 6]) AS k)
SELECT m.sample_id, ks.k::INTEGER AS k, m.n,
       CASE WHEN m.n = 0 THEN NULL WHEN m.flat THEN 0.0
            ELSE (SELECT fsum(power((o.value - m.mu0) - m.s1, ks.k)) FROM observations o
                  WHERE o.sample_id = m.sample_id AND o.value IS NOT NULL) / m.n END AS moment
FROM m CROSS JOIN ks
