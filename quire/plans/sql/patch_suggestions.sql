WITH current_ads AS (
  SELECT record_id,
    nullif(nullif(trim(name), ''), 'NA') AS name,
    nullif(nullif(trim(name_id), ''), 'NA') AS name_id,
    nullif(nullif(trim(city), ''), 'NA') AS city
  FROM ads QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY transcribed_at DESC) = 1
), winners AS (
  SELECT trim(name) AS name, name_id FROM identity_patches
  QUALIFY row_number() OVER (PARTITION BY trim(name) ORDER BY issued_at DESC, patch_id DESC) = 1
), patched AS (
  SELECT a.name, a.city, CASE WHEN w.name IS NULL THEN a.name_id ELSE w.name_id END AS name_id
  FROM current_ads a LEFT JOIN winners w ON a.name = w.name
), named AS (
  SELECT name, city, name_id, name_id IS NULL AS open FROM patched WHERE name_id IS NULL OR NOT contains(name_id, '; ')
  UNION ALL
  SELECT * FROM (SELECT nullif(nullif(trim(name), ''), 'NA') AS name, nullif(nullif(trim(city), ''), 'NA') AS city, nullif(nullif(trim(name_id), ''), 'NA') AS name_id, false FROM people) WHERE name_id IS NOT NULL
), keyed AS (
  SELECT lower(regexp_replace(trim(name), '\s+', ' ', 'g')) AS name, upper(coalesce(t.city, n.city)) AS place_key, name_id, open
  FROM named n LEFT JOIN town_aliases t ON n.city = t.alias WHERE name IS NOT NULL AND n.city IS NOT NULL
), unkeyed AS (
  SELECT name, place_key, count(*) AS n_open FROM keyed WHERE open GROUP BY ALL
)
SELECT o.name, o.place_key, k.name_id, CAST(min(CASE WHEN o.name = k.name THEN 0 ELSE 1 END) AS INTEGER) AS distance,
  any_value(n_open) AS n_open, count(*) AS n_known
FROM unkeyed o JOIN keyed k ON o.place_key = k.place_key AND NOT k.open AND levenshtein(o.name, k.name) <= 1
GROUP BY o.name, o.place_key, k.name_id
