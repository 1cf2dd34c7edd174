-- Moments 2-4, deviation, shape coefficients and their readings per sample.
-- Deviations from the rounded mean are re-centred by their own mean (see central_moment).
WITH m0 AS (
  SELECT sample_id, count(value) AS n, fsum(value) / nullif(count(value), 0) AS mu0,
         min(value) AS lo, max(value) AS hi
  FROM observations GROUP BY sample_id
), m AS (
  SELECT m0.sample_id, m0.n, m0.mu0, m0.lo, m0.lo = m0.hi AS flat,
         fsum(o.value - m0.mu0) / nullif(m0.n, 0) AS s1
  FROM m0 LEFT JOIN observations o ON o.sample_id = m0.sample_id AND o.value IS NOT NULL
  GROUP BY m0.sample_id, m0.n, m0.mu0, m0.lo, m0.hi
), c AS (
  SELECT m.sample_id, m.n, CASE WHEN m.flat THEN m.lo ELSE m.mu0 + m.s1 END AS mu,
         CASE WHEN m.flat THEN 0.0 ELSE fsum(power((o.value - m.mu0) - m.s1, 2)) / m.n END AS m2,
         CASE WHEN m.flat THEN 0.0 ELSE fsum(power((o.value - m.mu0) - m.s1, 3)) / m.n END AS m3,
         CASE WHEN m.flat THEN 0.0 ELSE fsum(power((o.value - m.mu0) - m.s1, 4)) / m.n END AS m4
  FROM m LEFT JOIN observations o ON o.sample_id = m.sample_id AND o.value IS NOT NULL
  GROUP BY m.sample_id, m.n, m.mu0, m.s1, m.lo, m.flat
), s AS (
  SELECT *, sqrt(m2) AS sigma,
         CASE WHEN m2 > 0 THEN m3 / power(sqrt(m2), 3) END AS a3,
         CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS e4
  FROM c
)
SELECT sample_id, n, CASE WHEN n > 0 THEN mu END AS mean,
       CASE WHEN n > 0 THEN m2 END AS m2, CASE WHEN n > 0 THEN m3 END AS m3,
       CASE WHEN n > 0 THEN m4 END AS m4, CASE WHEN n > 0 THEN sigma END AS sigma, a3, e4,
       CASE WHEN a3 > 1e-9 THEN 'right' WHEN a3 < -1e-9 THEN 'left' WHEN a3 IS NOT NULL THEN 'symmetric' END
         AS skew_reading,
       CASE WHEN e4 > 1e-9 THEN 'heavy' WHEN e4 < -1e-9 THEN 'light' WHEN e4 IS NOT NULL THEN 'normal' END
         AS tail_reading
FROM s
