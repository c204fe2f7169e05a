-- Each raw city code with its display name (the code itself when unmapped) and row count.
SELECT l.city, coalesce(n.display_name, l.city) AS display_name, count(*)::BIGINT AS listings
FROM listings_raw l LEFT JOIN city_names n ON n.city_code = l.city
GROUP BY l.city, n.display_name
