-- Per city: linear quartiles of usable prices, IQR keep bounds, rows inside and outside.
WITH parsed AS (
  SELECT city, trim(regexp_replace(price, '[$,]', '', 'g')) AS s FROM listings_raw),
usable AS (
  SELECT city, CAST(s AS DOUBLE) AS p FROM parsed
  WHERE regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND CAST(s AS DOUBLE) > 0),
q AS (
  SELECT city, count(*)::BIGINT AS rows, quantile_cont(p, 0.25) AS q1,
         quantile_cont(p, 0.75) AS q3 FROM usable GROUP BY city),
b AS (
  SELECT *, q3 - q1 AS iqr, greatest(q1 - 3 * (q3 - q1), 5) AS lower,
         greatest(q3 + 3 * (q3 - q1), 50) AS upper FROM q)
SELECT b.city, b.rows, b.q1, b.q3, b.iqr, b.lower, b.upper,
       count(*) FILTER (WHERE u.p BETWEEN b.lower AND b.upper)::BIGINT AS kept,
       (b.rows - count(*) FILTER (WHERE u.p BETWEEN b.lower AND b.upper))::BIGINT AS dropped
FROM b JOIN usable u ON u.city = b.city
GROUP BY b.city, b.rows, b.q1, b.q3, b.iqr, b.lower, b.upper
