SELECT listing_id, nullif(nullif(trim(name), ''), 'NA') AS name, nullif(nullif(trim(street_address), ''), 'NA') AS street_address,
  nullif(nullif(trim(city), ''), 'NA') AS city, nullif(nullif(trim(state), ''), 'NA') AS state,
  nullif(nullif(trim(job_title), ''), 'NA') AS job_title, year, nullif(nullif(trim(source_name), ''), 'NA') AS source_name
FROM directory_listings
