-- Frequency form of the observations.
SELECT sample_id, value + 0.0 AS value, count(*) AS n
FROM observations WHERE value IS NOT NULL
GROUP BY sample_id, value + 0.0
