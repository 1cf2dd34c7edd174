-- Spread, skewness and excess kurtosis of each book's clean ratings (books with 10 or more).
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
, m0 AS (
  SELECT isbn, count(*) AS n, fsum(rating) / count(*) AS mu0, min(rating) = max(rating) AS flat
  FROM clean GROUP BY isbn HAVING count(*) >= 10
), m AS (
  -- Deviations from the rounded mean are re-centred by their own mean (see central_moment).
  SELECT m0.isbn, m0.n, m0.mu0, m0.flat, fsum(c.rating - m0.mu0) / m0.n AS s1
  FROM m0 JOIN clean c USING (isbn) GROUP BY m0.isbn, m0.n, m0.mu0, m0.flat
), c AS (
  SELECT m.isbn, m.n, m.mu0 + m.s1 AS mean,
         CASE WHEN m.flat THEN 0.0 ELSE fsum(power((x.rating - m.mu0) - m.s1, 2)) / m.n END AS m2,
         CASE WHEN m.flat THEN 0.0 ELSE fsum(power((x.rating - m.mu0) - m.s1, 3)) / m.n END AS m3,
         CASE WHEN m.flat THEN 0.0 ELSE fsum(power((x.rating - m.mu0) - m.s1, 4)) / m.n END AS m4
  FROM m JOIN clean x USING (isbn) GROUP BY m.isbn, m.n, m.mu0, m.s1, m.flat
)
SELECT isbn, n, mean, m2, CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM c
