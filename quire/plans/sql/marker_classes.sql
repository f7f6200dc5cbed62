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
)
SELECT job_title, count(*) AS n,
  CASE job_title WHEN 'Dressmaker' THEN 'lightskyblue' WHEN 'Milliner' THEN 'purple' WHEN 'Tailoress' THEN 'yellow'
    WHEN 'Store Owner' THEN 'lightgreen' WHEN 'Store owner' THEN 'lightgreen'
    WHEN 'Milliner; Dressmaker' THEN 'blueviolet' WHEN 'Milliner; dressmaker' THEN 'blueviolet'
    WHEN 'Tailor' THEN 'blue' WHEN 'Milliner; mantuamaker' THEN 'magenta' WHEN 'Milliner; Mantua-Maker' THEN 'magenta'
    WHEN 'Mantuamaker; Milliner' THEN 'magenta' WHEN 'Tailoress; apprentices' THEN 'orange' END AS fill_color
FROM current_ads GROUP BY job_title
