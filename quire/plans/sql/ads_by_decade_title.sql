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
), title_items AS (
  SELECT record_id, (u.i - 1)::INTEGER AS item_index, u.item, city, state, year
  FROM current_ads,
       LATERAL (SELECT generate_subscripts(coalesce(string_split(job_title, '; '), [NULL]), 1) AS i,
                       unnest(coalesce(string_split(job_title, '; '), [NULL])) AS item) u
), titles AS (
  SELECT record_id, item_index,
    CASE item WHEN 'Milliner' THEN 'Milliner' WHEN 'milliner' THEN 'Milliner'
              WHEN 'Dressmaker' THEN 'Dressmaker' WHEN 'dressmaker' THEN 'Dressmaker'
              WHEN 'Tailor' THEN 'Tailor'
              WHEN 'Tailoress' THEN 'Tailoress' WHEN 'tailoress' THEN 'Tailoress'
              WHEN 'Mantuamaker' THEN 'Mantuamaker' WHEN 'mantuamaker' THEN 'Mantuamaker'
              WHEN 'Mantua-Maker' THEN 'Mantuamaker'
              WHEN 'apprentices' THEN 'Apprentices' ELSE item END AS job_title,
    city, state, year
  FROM title_items
)
SELECT (year - year % 10)::INTEGER AS decade, job_title, count(*) AS n FROM titles WHERE year IS NOT NULL GROUP BY ALL
