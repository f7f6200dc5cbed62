WITH current_ads AS (
  SELECT record_id, nullif(nullif(trim(address), ''), 'NA') AS street, nullif(nullif(trim(city), ''), 'NA') AS city,
    nullif(nullif(trim(state), ''), 'NA') AS state, nullif(nullif(trim(name_id), ''), 'NA') AS name_id, year
  FROM ads QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY transcribed_at DESC) = 1
), sources AS (
  SELECT DISTINCT 'ad' AS source, record_id AS id, street, city, state, year, unnest(string_split(name_id, '; ')) AS name_id FROM current_ads
  UNION ALL
  SELECT DISTINCT 'directory', listing_id, nullif(nullif(trim(street_address), ''), 'NA'), nullif(nullif(trim(city), ''), 'NA'),
    nullif(nullif(trim(state), ''), 'NA'), year, nullif(nullif(trim(name_id), ''), 'NA')
  FROM directory_listings JOIN listing_people USING (listing_id)
), stays AS (
  SELECT lower(regexp_replace(trim(street), '\s+', ' ', 'g')) AS street,
    lower(regexp_replace(trim(coalesce(t.city, s.city) || ', ' || state), '\s+', ' ', 'g')) AS town,
    name_id, count(*) AS n_sources, min(year) AS first_year, max(year) AS last_year
  FROM sources s LEFT JOIN town_aliases t ON s.city = t.alias
  WHERE street IS NOT NULL AND s.city IS NOT NULL AND state IS NOT NULL AND year IS NOT NULL AND name_id IS NOT NULL GROUP BY 1, 2, 3
), others AS (
  SELECT s.street, s.town, s.name_id, count(*) FILTER (o.first_year <= s.last_year AND o.last_year >= s.first_year) AS n_sharing,
    min({'gap': s.first_year - o.last_year, 'name_id': o.name_id}) FILTER (o.last_year < s.first_year) AS earlier
  FROM stays s JOIN stays o ON o.street = s.street AND o.town = s.town AND o.name_id != s.name_id GROUP BY ALL
)
SELECT s.street, s.town, s.name_id, n_sources, first_year, last_year, coalesce(n_sharing, 0) AS n_sharing,
  earlier.name_id AS predecessor, earlier.gap AS gap_years
FROM stays s LEFT JOIN others USING (street, town, name_id)
