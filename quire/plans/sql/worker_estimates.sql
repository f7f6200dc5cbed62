WITH current_ads AS (
  SELECT record_id, nullif(nullif(trim(name_id), ''), 'NA') AS name_id, year
  FROM ads QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY transcribed_at DESC) = 1
), advertised AS (
  SELECT DISTINCT year - year % 10 AS decade, unnest(string_split(name_id, '; ')) AS name_id FROM current_ads WHERE year IS NOT NULL
), listed AS (
  SELECT DISTINCT year - year % 10 AS decade, nullif(nullif(trim(name_id), ''), 'NA') AS name_id
  FROM directory_listings JOIN listing_people USING (listing_id) WHERE year IS NOT NULL AND nullif(nullif(trim(name_id), ''), 'NA') IS NOT NULL
), counts AS (
  SELECT decade, count(a.name_id) AS n_ads, count(l.name_id) AS n_directories, count(a.name_id || l.name_id) AS n_both
  FROM advertised a FULL JOIN listed l USING (decade, name_id) GROUP BY decade
)
SELECT decade, n_ads, n_directories, n_both, (n_ads + 1) * (n_directories + 1) / (n_both + 1) - 1 AS estimate,
  sqrt((n_ads + 1.0::DOUBLE) * (n_directories + 1) * (n_ads - n_both) * (n_directories - n_both) / ((n_both + 1) ** 2 * (n_both + 2))) AS std_error
FROM counts
