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
)
SELECT person_id, concat_ws(', ', address, city, state) AS street_address FROM clean_people
