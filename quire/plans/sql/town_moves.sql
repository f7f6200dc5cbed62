WITH current_ads AS (
  SELECT record_id,
    nullif(nullif(trim(name_id), ''), 'NA') AS name_id,
    year,
    nullif(nullif(trim(city), ''), 'NA') AS city
  FROM ads QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY transcribed_at DESC) = 1
), items AS (
  SELECT unnest(string_split(name_id, '; ')) AS name_id, year, city FROM current_ads WHERE year IS NOT NULL AND city IS NOT NULL
), settled AS (
  SELECT name_id, year, min(upper(coalesce(t.city, i.city))) AS place
  FROM items i LEFT JOIN town_aliases t ON i.city = t.alias
  GROUP BY name_id, year HAVING count(DISTINCT upper(coalesce(t.city, i.city))) = 1
), steps AS (
  SELECT name_id, year, place, lag(place) OVER (PARTITION BY name_id ORDER BY year) AS before FROM settled
)
SELECT before AS from_place, place AS to_place, count(*) AS n_moves, count(DISTINCT name_id) AS n_people,
  min(year) AS first_year, max(year) AS last_year
FROM steps WHERE before <> place GROUP BY ALL
