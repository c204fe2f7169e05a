-- The first landed row (smallest src_order) of every (id, city).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id, city ORDER BY src_order) AS rn
  FROM listings_raw) WHERE rn = 1
