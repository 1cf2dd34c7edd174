-- Mean of every sample: sum / n over non-null values (an accurate sum).
SELECT sample_id, count(value) AS n,
       CASE WHEN count(value) > 0 THEN fsum(value) / count(value) END AS mean
FROM observations
GROUP BY sample_id
