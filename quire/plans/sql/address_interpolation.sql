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
), unknown AS (
  SELECT c.*, split_part(street, ' ', 1)::INTEGER AS number, substr(street, strpos(street, ' ') + 1) || ', ' || town AS address
  FROM counted c WHERE regexp_matches(street, '^[1-9][0-9]{0,8} .') AND street || ', ' || town NOT IN (SELECT place FROM places)
), known AS (
  SELECT split_part(place, ' ', 1)::INTEGER AS number, substr(place, strpos(place, ' ') + 1) AS address, lon, lat
  FROM places WHERE regexp_matches(place, '^[1-9][0-9]{0,8} .')
), neighbours AS (
  SELECT u.street, u.town, u.n_rows, u.number, b.number AS number_below, a.number AS number_above,
    b.lon AS x0, b.lat AS y0, a.lon AS x1, a.lat AS y1
  FROM unknown u ASOF LEFT JOIN known b ON u.address = b.address AND u.number > b.number
  ASOF LEFT JOIN known a ON u.address = a.address AND u.number < a.number
)
SELECT street, town, n_rows, number_below, number_above,
  coalesce(x0 + (x1 - x0) * (number - number_below) / (number_above - number_below), x0, x1) AS lon,
  coalesce(y0 + (y1 - y0) * (number - number_below) / (number_above - number_below), y0, y1) AS lat
FROM neighbours
