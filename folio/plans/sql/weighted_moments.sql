-- Moments of samples in frequency form; invalid rows skipped, repeated values add up.
WITH v AS (
  SELECT sample_id, value, n FROM value_counts WHERE value IS NOT NULL AND n > 0
), m0 AS (
  SELECT s.sample_id, coalesce(sum(v.n), 0)::BIGINT AS n_total,
         fsum(v.n * v.value) / nullif(sum(v.n), 0) AS mu0, min(v.value) AS lo, max(v.value) AS hi
  FROM (SELECT DISTINCT sample_id FROM value_counts) s LEFT JOIN v USING (sample_id)
  GROUP BY s.sample_id
), m AS (
  -- Deviations from the rounded mean are re-centred by their own mean (see central_moment).
  SELECT m0.sample_id, m0.n_total, m0.mu0, m0.lo, m0.lo = m0.hi AS flat,
         fsum(v.n * (v.value - m0.mu0)) / nullif(m0.n_total, 0) AS s1
  FROM m0 LEFT JOIN v USING (sample_id)
  GROUP BY m0.sample_id, m0.n_total, m0.mu0, m0.lo, m0.hi
), c AS (
  SELECT m.sample_id, m.n_total, CASE WHEN m.flat THEN m.lo ELSE m.mu0 + m.s1 END AS mu,
         CASE WHEN m.flat THEN 0.0 ELSE fsum(v.n * power((v.value - m.mu0) - m.s1, 2)) / m.n_total END AS m2,
         CASE WHEN m.flat THEN 0.0 ELSE fsum(v.n * power((v.value - m.mu0) - m.s1, 3)) / m.n_total END AS m3,
         CASE WHEN m.flat THEN 0.0 ELSE fsum(v.n * power((v.value - m.mu0) - m.s1, 4)) / m.n_total END AS m4
  FROM m LEFT JOIN v USING (sample_id)
  GROUP BY m.sample_id, m.n_total, m.mu0, m.s1, m.lo, m.flat
)
SELECT sample_id, n_total, CASE WHEN n_total > 0 THEN mu END AS mean,
       CASE WHEN n_total > 0 THEN m2 END AS m2, CASE WHEN n_total > 0 THEN m3 END AS m3,
       CASE WHEN n_total > 0 THEN m4 END AS m4,
       CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM c
