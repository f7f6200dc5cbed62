WITH versions AS (
  SELECT DISTINCT record_id, transcribed_at,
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
    CAST(year AS VARCHAR) AS year,
    nullif(nullif(trim(source_location), ''), 'NA') AS source_location,
    nullif(nullif(trim(ad_id), ''), 'NA') AS ad_id,
    nullif(nullif(trim(name_id), ''), 'NA') AS name_id
  FROM ads
), compared AS (
SELECT record_id, transcribed_at, 'name' AS field, lag(name) OVER w AS old_value, name AS new_value, row_number() OVER w AS version FROM versions WINDOW w AS (PARTITION BY record_id ORDER BY transcribed_at)
UNION ALL SELECT record_id, transcribed_at, 'job_title' AS field, lag(job_title) OVER w AS old_value, job_title AS new_value, row_number() OVER w AS version FROM versions WINDOW w AS (PARTITION BY record_id ORDER BY transcribed_at)
UNION ALL SELECT record_id, transcribed_at, 'address' AS field, lag(address) OVER w AS old_value, address AS new_value, row_number() OVER w AS version FROM versions WINDOW w AS (PARTITION BY record_id ORDER BY transcribed_at)
UNION ALL SELECT record_id, transcribed_at, 'city' AS field, lag(city) OVER w AS old_value, city AS new_value, row_number() OVER w AS version FROM versions WINDOW w AS (PARTITION BY record_id ORDER BY transcribed_at)
UNION ALL SELECT record_id, transcribed_at, 'state' AS field, lag(state) OVER w AS old_value, state AS new_value, row_number() OVER w AS version FROM versions WINDOW w AS (PARTITION BY record_id ORDER BY transcribed_at)
UNION ALL SELECT record_id, transcribed_at, 'location_type' AS field, lag(location_type) OVER w AS old_value, location_type AS new_value, row_number() OVER w AS version FROM versions WINDOW w AS (PARTITION BY record_id ORDER BY transcribed_at)
UNION ALL SELECT record_id, transcribed_at, 'additional_details' AS field, lag(additional_details) OVER w AS old_value, additional_details AS new_value, row_number() OVER w AS version FROM versions WINDOW w AS (PARTITION BY record_id ORDER BY transcribed_at)
UNION ALL SELECT record_id, transcribed_at, 'source_type' AS field, lag(source_type) OVER w AS old_value, source_type AS new_value, row_number() OVER w AS version FROM versions WINDOW w AS (PARTITION BY record_id ORDER BY transcribed_at)
UNION ALL SELECT record_id, transcribed_at, 'ad_type' AS field, lag(ad_type) OVER w AS old_value, ad_type AS new_value, row_number() OVER w AS version FROM versions WINDOW w AS (PARTITION BY record_id ORDER BY transcribed_at)
UNION ALL SELECT record_id, transcribed_at, 'source_name' AS field, lag(source_name) OVER w AS old_value, source_name AS new_value, row_number() OVER w AS version FROM versions WINDOW w AS (PARTITION BY record_id ORDER BY transcribed_at)
UNION ALL SELECT record_id, transcribed_at, 'year' AS field, lag(year) OVER w AS old_value, year AS new_value, row_number() OVER w AS version FROM versions WINDOW w AS (PARTITION BY record_id ORDER BY transcribed_at)
UNION ALL SELECT record_id, transcribed_at, 'source_location' AS field, lag(source_location) OVER w AS old_value, source_location AS new_value, row_number() OVER w AS version FROM versions WINDOW w AS (PARTITION BY record_id ORDER BY transcribed_at)
UNION ALL SELECT record_id, transcribed_at, 'ad_id' AS field, lag(ad_id) OVER w AS old_value, ad_id AS new_value, row_number() OVER w AS version FROM versions WINDOW w AS (PARTITION BY record_id ORDER BY transcribed_at)
UNION ALL SELECT record_id, transcribed_at, 'name_id' AS field, lag(name_id) OVER w AS old_value, name_id AS new_value, row_number() OVER w AS version FROM versions WINDOW w AS (PARTITION BY record_id ORDER BY transcribed_at)
)
SELECT record_id, transcribed_at, field, old_value, new_value
FROM compared WHERE version > 1 AND old_value IS DISTINCT FROM new_value
