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
), items AS (
  SELECT record_id, unnest(string_split(name_id, '; ')) AS item, year, city FROM current_ads WHERE name_id IS NOT NULL
), keyed AS (
  SELECT i.*, upper(coalesce(t.city, i.city)) AS place_key FROM items i LEFT JOIN town_aliases t ON i.city = t.alias
)
SELECT item AS name_id, count(DISTINCT record_id) AS n_ads, min(year) AS first_year, max(year) AS last_year,
  count(DISTINCT place_key) AS n_towns
FROM keyed WHERE item IS NOT NULL GROUP BY item
