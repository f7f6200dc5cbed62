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
), ages AS (
  SELECT DISTINCT name, birth_date, ad_date FROM clean_people
), parsed AS (
  SELECT *, CASE WHEN regexp_full_match(birth_date, '(([0-9]{1,2} )?(January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) )?[0-9]{4}')
  THEN try_strptime(birth_date, ['%d %B %Y', '%d %b %Y', '%B %Y', '%b %Y', '%Y'])::DATE END AS birth_date_format, CASE WHEN regexp_full_match(ad_date, '(([0-9]{1,2} )?(January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) )?[0-9]{4}')
  THEN try_strptime(ad_date, ['%d %B %Y', '%d %b %Y', '%B %Y', '%b %Y', '%Y'])::DATE END AS ad_date_format FROM ages
), person_ages AS (
  SELECT *, ((12 * (year(ad_date_format) - year(birth_date_format)) + month(ad_date_format) - month(birth_date_format)
   - CASE WHEN ad_date_format >= birth_date_format AND day(ad_date_format) < day(birth_date_format) THEN 1 ELSE 0 END
   + CASE WHEN ad_date_format < birth_date_format AND day(ad_date_format) > day(birth_date_format) THEN 1 ELSE 0 END) / 12e0 + datediff('day', (birth_date_format + to_months((12 * (year(ad_date_format) - year(birth_date_format)) + month(ad_date_format) - month(birth_date_format)
   - CASE WHEN ad_date_format >= birth_date_format AND day(ad_date_format) < day(birth_date_format) THEN 1 ELSE 0 END
   + CASE WHEN ad_date_format < birth_date_format AND day(ad_date_format) > day(birth_date_format) THEN 1 ELSE 0 END)::INTEGER))::DATE, ad_date_format) / 365.25e0) AS age_ad FROM parsed
), vals AS (SELECT age_ad AS v FROM person_ages), stats AS (
  SELECT count(v) AS n, stddev_samp(v) AS sd, min(v) AS vmin, max(v) AS vmax,
    quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
  FROM vals WHERE v IS NOT NULL AND isfinite(v) 
), kept AS (
  SELECT *, 0.9 * coalesce(nullif(coalesce(nullif(coalesce(nullif(least(sd, iqr / 1.34), 0), sd), 0), abs(vmin)), 0), 1)
         * pow(n, -0.2) AS h
  FROM stats WHERE n >= 2
), grid_bounds AS (
  SELECT least(0, min(vmin)) AS glo, greatest(60, max(vmax)) AS ghi FROM kept
), grid AS (
  SELECT i::INTEGER AS grid_index, glo + i * (ghi - glo) / 511 AS x FROM grid_bounds, range(512) t(i)
)
SELECT grid_index, x, sum(exp(-0.5 * pow((x - v) / h, 2))) / (any_value(n) * any_value(h) * sqrt(2 * pi())) AS density
FROM kept JOIN vals ON TRUE CROSS JOIN grid
WHERE v IS NOT NULL AND isfinite(v)
GROUP BY grid_index, x
