-- The three yes/no flags as 0/1: 1 only for lower-cased 't' or 'true'.
SELECT src_order,
  CASE WHEN lower(host_is_superhost) IN ('t', 'true') THEN 1 ELSE 0 END::INTEGER AS host_is_superhost,
  CASE WHEN lower(host_identity_verified) IN ('t', 'true') THEN 1 ELSE 0 END::INTEGER AS host_identity_verified,
  CASE WHEN lower(instant_bookable) IN ('t', 'true') THEN 1 ELSE 0 END::INTEGER AS instant_bookable
FROM listings_raw
