WITH current_raw AS (
  SELECT * FROM ads QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY transcribed_at DESC) = 1
), current_ads AS (
  SELECT record_id,
    nullif(nullif(trim(name), ''), 'NA') AS name,
    nullif(nullif(trim(job_title), ''), 'NA') AS job_title,
    nullif(nullif(trim(address), ''), 'NA') AS address,
    nullif(nullif(trim(city), ''), 'NA') AS city,
    nullif(nullif(trim(state), ''), 'NA') AS state,
    nullif(nullif(trim(location_type), ''), 'NA') AS location_type,
    nullif(nullif(trim(additional_details), ''), 'NA') AS additional_details,
    nullif(nullif(trim(source_type), ''), 'NA') AS source_type,
    nullif(nullif(trim(ad_type), ''), 'NA') AS ad_type,
    nullif(nullif(trim(source_name), ''), 'NA') AS source_name,
    year,
    nullif(nullif(trim(source_location), ''), 'NA') AS source_location,
    nullif(nullif(trim(ad_id), ''), 'NA') AS ad_id,
    nullif(nullif(trim(name_id), ''), 'NA') AS name_id,
    transcribed_at
  FROM current_raw
), vals AS (SELECT year::DOUBLE AS v FROM current_ads), stats AS (
  SELECT count(v) AS n, stddev_samp(v) AS sd, min(v) AS vmin, max(v) AS vmax,
    quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
  FROM vals WHERE v IS NOT NULL AND isfinite(v) 
), kept AS (
  SELECT *, 0.9 * coalesce(nullif(coalesce(nullif(coalesce(nullif(least(sd, iqr / 1.34), 0), sd), 0), abs(vmin)), 0), 1)
         * pow(n, -0.2) AS h
  FROM stats WHERE n >= 2
), grid_bounds AS (
  SELECT min(vmin) AS glo, max(vmax) AS ghi FROM kept
), grid AS (
  SELECT i::INTEGER AS grid_index, glo + i * (ghi - glo) / 511 AS x FROM grid_bounds, range(512) t(i)
)
SELECT grid_index, x, sum(exp(-0.5 * pow((x - v) / h, 2))) / (any_value(n) * any_value(h) * sqrt(2 * pi())) AS density
FROM kept JOIN vals ON TRUE CROSS JOIN grid
WHERE v IS NOT NULL AND isfinite(v)
GROUP BY grid_index, x
