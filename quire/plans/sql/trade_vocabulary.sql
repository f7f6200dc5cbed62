WITH current_ads AS (
  SELECT * REPLACE (nullif(nullif(trim(name), ''), 'NA') AS name, nullif(nullif(trim(job_title), ''), 'NA') AS job_title,
    nullif(nullif(trim(address), ''), 'NA') AS address, nullif(nullif(trim(city), ''), 'NA') AS city,
    nullif(nullif(trim(state), ''), 'NA') AS state, nullif(nullif(trim(location_type), ''), 'NA') AS location_type,
    nullif(nullif(trim(additional_details), ''), 'NA') AS additional_details, nullif(nullif(trim(source_type), ''), 'NA') AS source_type,
    nullif(nullif(trim(ad_type), ''), 'NA') AS ad_type, nullif(nullif(trim(source_name), ''), 'NA') AS source_name,
    nullif(nullif(trim(source_location), ''), 'NA') AS source_location, nullif(nullif(trim(ad_id), ''), 'NA') AS ad_id,
    nullif(nullif(trim(name_id), ''), 'NA') AS name_id)
  FROM ads QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY transcribed_at DESC) = 1
), distinct_ads AS (
  SELECT row_number() OVER () AS ad, job_title, additional_details
  FROM (SELECT DISTINCT * EXCLUDE (record_id, transcribed_at) FROM current_ads) WHERE job_title IS NOT NULL AND additional_details IS NOT NULL
), titles AS (
  SELECT DISTINCT ad, CASE WHEN item IN ('milliner') THEN 'Milliner' WHEN item IN ('dressmaker') THEN 'Dressmaker'
              WHEN item IN ('tailoress') THEN 'Tailoress' WHEN item IN ('mantuamaker', 'Mantua-Maker') THEN 'Mantuamaker'
              WHEN item = 'apprentices' THEN 'Apprentices' ELSE item END AS job_title
  FROM (SELECT ad, unnest(string_split(job_title, '; ')) AS item FROM distinct_ads)
), words AS (
  SELECT DISTINCT ad, lower(unnest(regexp_extract_all(additional_details, '[\p{L}\p{M}]+'))) AS word FROM distinct_ads
), of_title AS (
  SELECT job_title, count(*) AS in_title FROM titles GROUP BY ALL
), of_word AS (
  SELECT word, count(*) AS with_word FROM words GROUP BY ALL
), counts AS (
  SELECT job_title, word, count(*) AS n_title FROM titles JOIN words USING (ad) GROUP BY ALL
), cells AS (
  SELECT job_title, word, n_title, with_word - n_title AS n_other, n_title + 0.5::DOUBLE AS a, in_title - n_title + 0.5::DOUBLE AS b,
    with_word - n_title + 0.5::DOUBLE AS c, (SELECT count(*) FROM distinct_ads) - in_title - (with_word - n_title) + 0.5::DOUBLE AS d
  FROM counts JOIN of_title USING (job_title) JOIN of_word USING (word)
)
SELECT job_title, word, n_title, n_other, ln(a * d / (b * c)) / sqrt(1 / a + 1 / b + 1 / c + 1 / d) AS score FROM cells
