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
), keyed AS (SELECT *, lower(regexp_replace(trim(name), '\s+', ' ', 'g')) AS k FROM merged)
SELECT a.row_key AS record_id, a.name, count(d.row_key) AS n_listings, min(d.year) AS first_listing_year, max(d.year) AS last_listing_year
FROM keyed a LEFT JOIN keyed d ON d.origin = 'directory' AND a.k = d.k
WHERE a.origin = 'ad' GROUP BY a.row_key, a.name
