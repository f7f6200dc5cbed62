WITH current_raw AS (
  SELECT * FROM ads QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY transcribed_at DESC) = 1
), current_ads AS (
  SELECT record_id,
    nullif(nullif(trim(name), ''), 'NA') AS name,
    nullif(nullif(trim(job_title), ''), 'NA') AS job_title,
    nullif(nullif(trim(address), ''), 'NA') AS address,
    nullif(nullif(trim(city), ''), 'NA') AS city,
    nullif(nullif(trim(state), ''), 'NA') AS state,
    nullif(nullif(trim(location_type), ''), 'NA') AS location_type,
    nullif(nullif(trim(additional_details), ''), 'NA') AS additional_details,
    nullif(nullif(trim(source_type), ''), 'NA') AS source_type,
    nullif(nullif(trim(ad_type), ''), 'NA') AS ad_type,
    nullif(nullif(trim(source_name), ''), 'NA') AS source_name,
    year,
    nullif(nullif(trim(source_location), ''), 'NA') AS source_location,
    nullif(nullif(trim(ad_id), ''), 'NA') AS ad_id,
    nullif(nullif(trim(name_id), ''), 'NA') AS name_id,
    transcribed_at
  FROM current_raw
), clean_directory AS (
  SELECT listing_id, nullif(nullif(trim(name), ''), 'NA') AS name, nullif(nullif(trim(street_address), ''), 'NA') AS street_address,
    nullif(nullif(trim(city), ''), 'NA') AS city, nullif(nullif(trim(state), ''), 'NA') AS state,
    nullif(nullif(trim(job_title), ''), 'NA') AS job_title, year
  FROM directory_listings
), merged AS (
  SELECT 'ad' AS origin, record_id AS row_key, name, job_title,
    concat_ws(', ', coalesce(address, 'NA'), coalesce(city, 'NA'), coalesce(state, 'NA')) AS street_address, year, source_name
  FROM current_ads WHERE city = 'Harborton' AND address IS NOT NULL
  UNION ALL
  SELECT 'directory', listing_id, name, job_title,
    concat_ws(', ', coalesce(street_address, 'NA'), coalesce(city, 'NA'), coalesce(state, 'NA')), year, 'Harborton City Directory'
  FROM clean_directory WHERE city = 'Harborton'
), clean_people AS (
  SELECT person_id,
    nullif(nullif(trim(name), ''), 'NA') AS name, nullif(nullif(trim(birth_date), ''), 'NA') AS birth_date,
    nullif(nullif(trim(birth_city), ''), 'NA') AS birth_city, nullif(nullif(trim(birth_state), ''), 'NA') AS birth_state,
    nullif(nullif(trim(father), ''), 'NA') AS father, nullif(nullif(trim(mother), ''), 'NA') AS mother,
    nullif(nullif(trim(address), ''), 'NA') AS address, nullif(nullif(trim(city), ''), 'NA') AS city,
    nullif(nullif(trim(state), ''), 'NA') AS state, nullif(nullif(trim(spouse), ''), 'NA') AS spouse,
    nullif(nullif(trim(marriage_date), ''), 'NA') AS marriage_date,
    coalesce(nullif(nullif(trim(ad_date), ''), 'NA'),
             CASE WHEN nullif(nullif(trim(ad_id), ''), 'NA') = 'Harborton1844' THEN '1844' END) AS ad_date,
    nullif(nullif(trim(death_date), ''), 'NA') AS death_date, nullif(nullif(trim(death_place), ''), 'NA') AS death_place,
    nullif(nullif(trim(relatives), ''), 'NA') AS relatives, nullif(nullif(trim(notes), ''), 'NA') AS notes,
    nullif(nullif(trim(confidence), ''), 'NA') AS confidence, nullif(nullif(trim(ad_link), ''), 'NA') AS ad_link,
    nullif(nullif(trim(ad_id), ''), 'NA') AS ad_id, nullif(nullif(trim(name_id), ''), 'NA') AS name_id
  FROM people
), ad_keys AS (
  SELECT concat_ws(', ', coalesce(t.city, c.city), c.state) AS k
  FROM current_ads c LEFT JOIN town_aliases t ON c.city = t.alias
  WHERE c.state = 'MA' AND c.city IS NOT NULL
), person_keys AS (
  SELECT concat_ws(', ', p.address, p.city, p.state) AS k
  FROM clean_people p JOIN (SELECT DISTINCT ad_id, ad_link FROM ad_links) l ON p.ad_id = l.ad_id
  WHERE p.state IS NOT NULL
), all_keys AS (
  SELECT lower(regexp_replace(trim(k), '\s+', ' ', 'g')) AS address_key FROM (
    SELECT street_address AS k FROM merged UNION ALL SELECT k FROM ad_keys UNION ALL SELECT k FROM person_keys)
), counted AS (
  SELECT address_key, count(*) AS n_rows FROM all_keys WHERE address_key IS NOT NULL AND address_key <> '' GROUP BY address_key
), places AS (
  SELECT lower(regexp_replace(trim(location), '\s+', ' ', 'g')) AS address_key, arg_min(lon, location) AS lon,
    arg_min(lat, location) AS lat
  FROM gazetteer GROUP BY 1
)
SELECT c.address_key, c.n_rows, p.lon, p.lat, (p.lon IS NOT NULL AND p.lat IS NOT NULL) AS resolved
FROM counted c LEFT JOIN places p USING (address_key)
