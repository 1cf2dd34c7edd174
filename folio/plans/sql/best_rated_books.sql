-- Ten best-rated books among those with at least 20 clean ratings.
WITH clean AS (
  WITH t AS (
    SELECT *, upper(regexp_replace(isbn, '^[\s"]+|[\s"]+$|[\s\-]', '', 'g')) AS s FROM book_ratings
  ), u AS (
    SELECT *, CASE
      WHEN regexp_full_match(s, '978[0-9]{10}')
       AND list_sum(list_transform(range(13), lambda i:
             (CASE WHEN i % 2 = 0 THEN 1 ELSE 3 END) * (ascii(substr(s, i + 1, 1)) - 48))) % 10 = 0
      THEN substr(s, 4, 9) || substr('0123456789X',
             ((11 - list_sum(list_transform(range(9), lambda i:
                 (10 - i) * (ascii(substr(s, i + 4, 1)) - 48))) % 11) % 11)::INTEGER + 1, 1)
      ELSE s END AS c
    FROM t
  ), k AS (
    SELECT *, CASE
      WHEN regexp_full_match(c, '[0-9]{9}[0-9X]')
       AND list_sum(list_transform(range(10), lambda i:
             (10 - i) * CASE WHEN substr(c, i + 1, 1) = 'X' THEN 10 ELSE ascii(substr(c, i + 1, 1)) - 48 END)) % 11 = 0
      THEN c END AS key
    FROM u
  ), d AS (
    SELECT DISTINCT user_id, key AS isbn, book_rating, rated_at FROM k
    WHERE key IS NOT NULL AND book_rating BETWEEN 1 AND 10
  )
  SELECT user_id, isbn, avg(book_rating::DOUBLE) AS rating, count(*) AS n FROM d GROUP BY user_id, isbn
)
, per_book AS (
  SELECT isbn, avg(rating) AS mean_rating, count(*) AS n_ratings FROM clean GROUP BY isbn HAVING count(*) >= 20
)
SELECT rank, isbn, mean_rating, n_ratings FROM (
  SELECT (row_number() OVER (ORDER BY mean_rating DESC, n_ratings DESC, isbn))::INTEGER AS rank, *
  FROM per_book
) WHERE rank <= 10
