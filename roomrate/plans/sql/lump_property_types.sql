-- Row count of every property type (null included) and its lumped value: the 15 most
-- frequent non-null types (ties by value) stay, the rest and null become 'Other'.
WITH c AS (SELECT property_type, count(*)::BIGINT AS rows FROM listings_raw GROUP BY 1),
top AS (SELECT property_type FROM c WHERE property_type IS NOT NULL
        ORDER BY rows DESC, property_type ASC LIMIT 15)
SELECT c.property_type, c.rows,
       CASE WHEN t.property_type IS NOT NULL THEN c.property_type ELSE 'Other' END AS lumped
FROM c LEFT JOIN top t ON t.property_type = c.property_type
