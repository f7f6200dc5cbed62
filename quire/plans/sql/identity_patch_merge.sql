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
), winners AS (
  SELECT patch_id, name, name_id, issued_at FROM (SELECT patch_id, trim(name) AS name, name_id, issued_at FROM identity_patches)
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY issued_at DESC, patch_id DESC) = 1
)
SELECT a.record_id, a.name, CASE WHEN w.name IS NOT NULL THEN w.name_id ELSE a.name_id END AS name_id, w.name IS NOT NULL AS patched
FROM current_ads a LEFT JOIN winners w ON a.name = w.name
