-- Mean and population variance per sample and UTC day.
WITH d AS (SELECT sample_id, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day, value FROM observations),
m0 AS (SELECT sample_id, day, count(value) AS n, fsum(value) / nullif(count(value), 0) AS mu0,
              min(value) AS lo, max(value) AS hi FROM d GROUP BY sample_id, day),
-- Deviations from the rounded mean are re-centred by their own mean (see central_moment).
m AS (SELECT m0.sample_id, m0.day, m0.n, m0.mu0, m0.lo, m0.lo = m0.hi AS flat,
             fsum(d.value - m0.mu0) / nullif(m0.n, 0) AS s1
      FROM m0 LEFT JOIN d ON d.sample_id = m0.sample_id AND d.day = m0.day AND d.value IS NOT NULL
      GROUP BY m0.sample_id, m0.day, m0.n, m0.mu0, m0.lo, m0.hi)
SELECT m.sample_id, m.day, m.n,
       CASE WHEN m.n = 0 THEN NULL WHEN m.flat THEN m.lo ELSE m.mu0 + m.s1 END AS mean,
       CASE WHEN m.n = 0 THEN NULL WHEN m.flat THEN 0.0
            ELSE fsum(power((d.value - m.mu0) - m.s1, 2)) / m.n END AS m2
FROM m LEFT JOIN d ON d.sample_id = m.sample_id AND d.day = m.day AND d.value IS NOT NULL
GROUP BY m.sample_id, m.day, m.n, m.mu0, m.s1, m.lo, m.flat
