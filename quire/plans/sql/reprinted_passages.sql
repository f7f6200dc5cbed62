WITH current_ads AS (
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
    nullif(nullif(trim(name_id), ''), 'NA') AS name_id
  FROM ads QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY transcribed_at DESC) = 1
), contents AS (
  SELECT DISTINCT name, job_title, address, city, state, location_type, additional_details, source_type, ad_type, source_name, year, source_location, ad_id, name_id FROM current_ads
), passages AS (
  SELECT source_name, year, unnest(list_distinct(list_transform(string_split(additional_details, ';'),
    lambda part: lower(regexp_replace(trim(translate(part, '"«»', '')), '\s+', ' ', 'g'))))) AS passage
  FROM contents
)
SELECT passage, count(*) AS n_ads, count(DISTINCT source_name) AS n_sources, min(year) AS first_year, max(year) AS last_year,
  first(source_name ORDER BY year, source_name) FILTER (source_name IS NOT NULL AND year IS NOT NULL) AS first_source
FROM passages WHERE passage <> '' GROUP BY passage HAVING count(DISTINCT source_name) >= 2
