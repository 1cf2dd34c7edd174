-- Arrival delays of raw rating rows per month of event time.
WITH r AS (
  SELECT CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month,
         epoch_us(loaded_at) - epoch_us(rated_at) AS d
  FROM book_ratings WHERE rated_at IS NOT NULL
)
SELECT month, count(*) AS n_rows, count(*) FILTER (WHERE d > 86400000000) AS late_rows,
       count(*) FILTER (WHERE d > 86400000000) / count(*) AS late_share,
       max(d) / 86400000000.0 AS max_delay_days,
       count(*) FILTER (WHERE d < 0) AS negative_delay_rows
FROM r GROUP BY month
