WITH current_ads AS (
  SELECT record_id,
    nullif(nullif(trim(name_id), ''), 'NA') AS name_id,
    year
  FROM ads QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY transcribed_at DESC) = 1
), dates AS (
  SELECT person_id, nullif(nullif(trim(name_id), ''), 'NA') AS name_id,
    nullif(nullif(trim(birth_date), ''), 'NA') AS birth_date, nullif(nullif(trim(death_date), ''), 'NA') AS death_date
  FROM people
), lives AS (
  SELECT person_id, name_id, CAST(year(CASE
      WHEN regexp_full_match(birth_date, '\d{4}') THEN try_strptime(birth_date, '%Y')
      WHEN regexp_full_match(birth_date, '[A-Z][a-z]+ \d{4}') THEN coalesce(try_strptime(birth_date, '%B %Y'), try_strptime(birth_date, '%b %Y'))
      WHEN regexp_full_match(birth_date, '\d{1,2} [A-Z][a-z]+ \d{4}') THEN coalesce(try_strptime(birth_date, '%d %B %Y'), try_strptime(birth_date, '%d %b %Y'))
    END) AS INTEGER) AS birth_year, CAST(year(CASE
      WHEN regexp_full_match(death_date, '\d{4}') THEN try_strptime(death_date, '%Y')
      WHEN regexp_full_match(death_date, '[A-Z][a-z]+ \d{4}') THEN coalesce(try_strptime(death_date, '%B %Y'), try_strptime(death_date, '%b %Y'))
      WHEN regexp_full_match(death_date, '\d{1,2} [A-Z][a-z]+ \d{4}') THEN coalesce(try_strptime(death_date, '%d %B %Y'), try_strptime(death_date, '%d %b %Y'))
    END) AS INTEGER) AS death_year FROM dates
), dated AS (
  SELECT DISTINCT 'ad' AS source, record_id AS row_key, unnest(string_split(name_id, '; ')) AS name_id, year FROM current_ads
  UNION ALL
  SELECT DISTINCT 'directory', listing_id, nullif(nullif(trim(p.name_id), ''), 'NA'), year
  FROM directory_listings JOIN listing_people p USING (listing_id)
)
SELECT person_id, source, row_key, name_id, year, birth_year, death_year,
  CASE WHEN year < birth_year THEN 'before birth' ELSE 'after death' END AS problem
FROM dated JOIN lives USING (name_id)
WHERE year < birth_year OR year > death_year
