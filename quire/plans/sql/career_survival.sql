WITH current_ads AS (
  SELECT record_id, nullif(nullif(trim(job_title), ''), 'NA') AS job_title, nullif(nullif(trim(name_id), ''), 'NA') AS name_id, year
  FROM ads QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY transcribed_at DESC) = 1
), titles AS (
  SELECT DISTINCT record_id, year, unnest(string_split(job_title, '; ')) AS item FROM current_ads WHERE year IS NOT NULL
), keys AS (
  SELECT DISTINCT record_id, unnest(string_split(name_id, '; ')) AS name_id FROM current_ads
), careers AS (
  SELECT CASE WHEN item IN ('milliner') THEN 'Milliner' WHEN item IN ('dressmaker') THEN 'Dressmaker'
              WHEN item IN ('tailoress') THEN 'Tailoress' WHEN item IN ('mantuamaker', 'Mantua-Maker') THEN 'Mantuamaker'
              WHEN item = 'apprentices' THEN 'Apprentices' ELSE item END AS job_title,
    name_id, max(year) - min(year) AS years, max(year) AS last_year
  FROM titles JOIN keys USING (record_id) GROUP BY 1, 2
), ended AS (
  SELECT job_title, years, count(*) AS n_ended FROM careers
  WHERE last_year < (SELECT max(last_year) FROM careers) GROUP BY ALL
), risks AS (
  SELECT e.job_title, e.years, count(*) AS n_at_risk, any_value(n_ended) AS n_ended
  FROM ended e JOIN careers c ON c.job_title = e.job_title AND c.years >= e.years GROUP BY ALL
)
SELECT r.job_title, r.years, r.n_at_risk, r.n_ended, product(1 - s.n_ended / s.n_at_risk) AS survival
FROM risks r JOIN risks s ON s.job_title = r.job_title AND s.years <= r.years GROUP BY ALL
