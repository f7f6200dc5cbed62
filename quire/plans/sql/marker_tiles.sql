WITH current_ads AS (
  SELECT record_id,
    nullif(nullif(trim(job_title), ''), 'NA') AS job_title,
    nullif(nullif(trim(address), ''), 'NA') AS address,
    nullif(nullif(trim(city), ''), 'NA') AS city,
    nullif(nullif(trim(state), ''), 'NA') AS state
  FROM ads QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY transcribed_at DESC) = 1
), listings AS (
  SELECT nullif(nullif(trim(job_title), ''), 'NA') AS job_title, nullif(nullif(trim(street_address), ''), 'NA') AS street_address, nullif(nullif(trim(city), ''), 'NA') AS city, nullif(nullif(trim(state), ''), 'NA') AS state
  FROM directory_listings
), persons AS (
  SELECT nullif(nullif(trim(ad_id), ''), 'NA') AS ad_id, nullif(nullif(trim(address), ''), 'NA') AS address, nullif(nullif(trim(city), ''), 'NA') AS city, nullif(nullif(trim(state), ''), 'NA') AS state FROM people
), titled AS (
  SELECT 'ad_points' AS layer, coalesce(t.city, a.city) || ', ' || state AS address, job_title
  FROM current_ads a LEFT JOIN town_aliases t ON a.city = t.alias WHERE state = 'MA' AND a.city IS NOT NULL
  UNION ALL SELECT 'directory_points', address || ', ' || city || ', ' || coalesce(state, 'NA'), job_title
  FROM current_ads WHERE city = 'Harborton' AND address IS NOT NULL
  UNION ALL SELECT 'directory_points', coalesce(street_address, 'NA') || ', ' || city || ', ' || coalesce(state, 'NA'), job_title
  FROM listings WHERE city = 'Harborton'
), marked AS (
  SELECT layer, address,
    CASE job_title WHEN 'Dressmaker' THEN 'lightskyblue' WHEN 'Milliner' THEN 'purple' WHEN 'Tailoress' THEN 'yellow'
      WHEN 'Store Owner' THEN 'lightgreen' WHEN 'Store owner' THEN 'lightgreen' WHEN 'Milliner; Dressmaker' THEN 'blueviolet'
      WHEN 'Milliner; dressmaker' THEN 'blueviolet' WHEN 'Dressmaker; milliner' THEN 'blueviolet' WHEN 'Tailor' THEN 'blue'
      WHEN 'Milliner; mantuamaker' THEN 'magenta' WHEN 'Milliner; Mantua-Maker' THEN 'magenta'
      WHEN 'Mantuamaker; Milliner' THEN 'magenta' WHEN 'Tailoress; apprentices' THEN 'orange'
      WHEN 'Tailor; tailoress' THEN 'darkseagreen3' END AS fill_color
  FROM titled
  UNION ALL SELECT 'person_points', concat_ws(', ', address, city, state), '#9cc1d1'
  FROM persons JOIN (SELECT DISTINCT ad_id, ad_link FROM ad_links WHERE ad_link IS NOT NULL) USING (ad_id) WHERE state IS NOT NULL
), places AS (
  SELECT lower(regexp_replace(trim(location), '\s+', ' ', 'g')) AS place, lon, lat FROM gazetteer
  QUALIFY row_number() OVER (PARTITION BY place ORDER BY location) = 1
), points AS (
  SELECT layer, fill_color, lon, lat, radians(lat) AS p FROM marked JOIN places ON place = lower(regexp_replace(trim(address), '\s+', ' ', 'g'))
  WHERE isfinite(lon) AND isfinite(lat) AND lon >= -180 AND lon < 180 AND abs(lat) <= 85.05
)
SELECT layer, CAST(zoom AS INTEGER) AS zoom, CAST(floor(2 ** zoom * (lon + 180) / 360) AS INTEGER) AS tile_x,
  CAST(floor(2 ** zoom * (1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2) AS INTEGER) AS tile_y, fill_color,
  count(*) AS n, avg(lon) AS lon, avg(lat) AS lat
FROM points, range(8, 15) AS zooms(zoom) GROUP BY ALL
