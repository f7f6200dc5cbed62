WITH current_ads AS (
  SELECT record_id,
    nullif(nullif(trim(address), ''), 'NA') AS address,
    nullif(nullif(trim(city), ''), 'NA') AS city,
    nullif(nullif(trim(state), ''), 'NA') AS state
  FROM ads QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY transcribed_at DESC) = 1
), rows_ AS (
  SELECT address AS street, city, state FROM current_ads
  UNION ALL SELECT nullif(nullif(trim(address), ''), 'NA') AS street, nullif(nullif(trim(city), ''), 'NA') AS city, nullif(nullif(trim(state), ''), 'NA') AS state FROM people
  UNION ALL SELECT nullif(nullif(trim(street_address), ''), 'NA') AS street, nullif(nullif(trim(city), ''), 'NA') AS city, nullif(nullif(trim(state), ''), 'NA') AS state FROM directory_listings
), counted AS (
  SELECT lower(regexp_replace(trim(street), '\s+', ' ', 'g')) AS street, lower(regexp_replace(trim(coalesce(t.city, r.city) || ', ' || state), '\s+', ' ', 'g')) AS town, count(*) AS n_rows
  FROM rows_ r LEFT JOIN town_aliases t ON r.city = t.alias WHERE r.city IS NOT NULL AND state IS NOT NULL GROUP BY ALL
), places AS (
  SELECT lower(regexp_replace(trim(location), '\s+', ' ', 'g')) AS place, lon, lat FROM gazetteer WHERE isfinite(lon) AND isfinite(lat)
  QUALIFY row_number() OVER (PARTITION BY place ORDER BY location) = 1
), placed AS (
  SELECT c.*, s.lon AS x, s.lat AS y, t.lon AS town_x, t.lat AS town_y,
    2 * 6371 * asin(sqrt(pow(sin(radians(t.lat - s.lat) / 2), 2)
      + cos(radians(s.lat)) * cos(radians(t.lat)) * pow(sin(radians(t.lon - s.lon) / 2), 2))) AS arc
  FROM counted c LEFT JOIN places s ON s.place = street || ', ' || town LEFT JOIN places t ON t.place = town
)
SELECT street, town, n_rows,
  CASE WHEN x IS NOT NULL THEN 'street' WHEN town_x IS NOT NULL THEN 'town' ELSE 'none' END AS precision,
  coalesce(x, town_x) AS lon, coalesce(y, town_y) AS lat,
  CASE WHEN x IS NOT NULL AND town_x IS NOT NULL THEN arc END AS town_km,
  CASE WHEN x IS NOT NULL AND town_x IS NOT NULL THEN arc END > 5 AS is_far
FROM placed
