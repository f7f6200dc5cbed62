WITH clean_people AS (
  SELECT person_id,
    nullif(nullif(trim(name), ''), 'NA') AS name, nullif(nullif(trim(birth_date), ''), 'NA') AS birth_date,
    nullif(nullif(trim(birth_city), ''), 'NA') AS birth_city, nullif(nullif(trim(birth_state), ''), 'NA') AS birth_state,
    nullif(nullif(trim(father), ''), 'NA') AS father, nullif(nullif(trim(mother), ''), 'NA') AS mother,
    nullif(nullif(trim(address), ''), 'NA') AS address, nullif(nullif(trim(city), ''), 'NA') AS city,
    nullif(nullif(trim(state), ''), 'NA') AS state, nullif(nullif(trim(spouse), ''), 'NA') AS spouse,
    nullif(nullif(trim(marriage_date), ''), 'NA') AS marriage_date,
    coalesce(nullif(nullif(trim(ad_date), ''), 'NA'),
             CASE WHEN nullif(nullif(trim(ad_id), ''), 'NA') = 'Harborton1844' THEN '1844' END) AS ad_date,
    nullif(nullif(trim(death_date), ''), 'NA') AS death_date, nullif(nullif(trim(death_place), ''), 'NA') AS death_place,
    nullif(nullif(trim(relatives), ''), 'NA') AS relatives, nullif(nullif(trim(notes), ''), 'NA') AS notes,
    nullif(nullif(trim(confidence), ''), 'NA') AS confidence, nullif(nullif(trim(ad_link), ''), 'NA') AS ad_link,
    nullif(nullif(trim(ad_id), ''), 'NA') AS ad_id, nullif(nullif(trim(name_id), ''), 'NA') AS name_id
  FROM people
), spouses AS (
  SELECT person_id, birth_date, marriage_date,
    generate_subscripts(string_split(spouse, '; '), 1) AS i, unnest(string_split(spouse, '; ')) AS spouse
  FROM clean_people WHERE spouse IS NOT NULL
), paired AS (
  SELECT person_id, (i - 1)::INTEGER AS position, spouse,
    nullif(nullif(string_split(marriage_date, '; ')[i], ''), 'NA') AS marriage_date, birth_date
  FROM spouses
), parsed AS (
  SELECT *, CASE WHEN regexp_full_match(marriage_date, '(([0-9]{1,2} )?(January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) )?[0-9]{4}')
  THEN try_strptime(marriage_date, ['%d %B %Y', '%d %b %Y', '%B %Y', '%b %Y', '%Y'])::DATE END AS marriage_date_format, CASE WHEN regexp_full_match(birth_date, '(([0-9]{1,2} )?(January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) )?[0-9]{4}')
  THEN try_strptime(birth_date, ['%d %B %Y', '%d %b %Y', '%B %Y', '%b %Y', '%Y'])::DATE END AS birth_date_format FROM paired
)
SELECT person_id, position, spouse, marriage_date, marriage_date_format,
  ((12 * (year(marriage_date_format) - year(birth_date_format)) + month(marriage_date_format) - month(birth_date_format)
   - CASE WHEN marriage_date_format >= birth_date_format AND day(marriage_date_format) < day(birth_date_format) THEN 1 ELSE 0 END
   + CASE WHEN marriage_date_format < birth_date_format AND day(marriage_date_format) > day(birth_date_format) THEN 1 ELSE 0 END) / 12e0 + datediff('day', (birth_date_format + to_months((12 * (year(marriage_date_format) - year(birth_date_format)) + month(marriage_date_format) - month(birth_date_format)
   - CASE WHEN marriage_date_format >= birth_date_format AND day(marriage_date_format) < day(birth_date_format) THEN 1 ELSE 0 END
   + CASE WHEN marriage_date_format < birth_date_format AND day(marriage_date_format) > day(birth_date_format) THEN 1 ELSE 0 END)::INTEGER))::DATE, marriage_date_format) / 365.25e0) AS age_marriage FROM parsed
