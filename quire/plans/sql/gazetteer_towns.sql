-- The projection after Snyder, Map Projections: A Working Manual, equations 14-15, 15-1 to 15-4 and 15-7 to 15-10.
WITH constants AS (
  SELECT 6378137.0::DOUBLE AS a, sqrt(2 / 298.257222101::DOUBLE - 1 / 298.257222101::DOUBLE ** 2) AS e,
    radians(41 + 43 / 60) AS phi1, radians(42 + 41 / 60) AS phi2, radians(41) AS phi0
), latitudes AS (
  SELECT location, lon, radians(lat) AS phi FROM gazetteer WHERE lon BETWEEN -180 AND 0 AND lat BETWEEN 0 AND 89
  UNION ALL SELECT 'phi0', NULL, phi0 FROM constants UNION ALL SELECT 'phi1', NULL, phi1 FROM constants UNION ALL SELECT 'phi2', NULL, phi2 FROM constants
), turned AS (
  SELECT location, lon, cos(phi) / sqrt(1 - e * e * sin(phi) ** 2) AS m,
    tan(pi() / 4 - phi / 2) / ((1 - e * sin(phi)) / (1 + e * sin(phi))) ** (e / 2) AS t
  FROM latitudes, constants
), cone AS (
  SELECT (ln(p1.m) - ln(p2.m)) / (ln(p1.t) - ln(p2.t)) AS n, p1.m / (n * p1.t ** n) AS f, p0.t AS t0
  FROM turned p0, turned p1, turned p2 WHERE p0.location = 'phi0' AND p1.location = 'phi1' AND p2.location = 'phi2'
), points AS (
  SELECT location, 200000 + a * f * t ** n * sin(n * radians(lon + 71.5)) AS x,
    750000 + a * f * t0 ** n - a * f * t ** n * cos(n * radians(lon + 71.5)) AS y
  FROM turned, cone, constants WHERE lon IS NOT NULL
), parts AS (
  SELECT TOWN, unnest(geometry) AS rings, generate_subscripts(geometry, 1) AS part FROM towns
), rings AS (
  SELECT TOWN, part, unnest(rings) AS ring, generate_subscripts(rings, 1) AS number FROM parts
), edges AS (
  SELECT TOWN, part, number, unnest(ring[:-2]) AS p, unnest(ring[2:]) AS q FROM rings
), crossed AS (
  SELECT location, TOWN, part, number FROM points JOIN edges
    ON y >= least(p.y, q.y) AND y < greatest(p.y, q.y) AND x < p.x + (y - p.y) * (q.x - p.x) / (q.y - p.y)
  GROUP BY ALL HAVING count(*) % 2 = 1
), containing AS (
  SELECT location, min(TOWN) AS town FROM (
    SELECT location, TOWN FROM crossed GROUP BY location, TOWN, part HAVING min(number) = 1 AND max(number) = 1) GROUP BY location
)
SELECT location, x, y, town, upper(location) = town || ', MA' OR ends_with(upper(location), ', ' || town || ', MA') AS is_named
FROM gazetteer LEFT JOIN points USING (location) LEFT JOIN containing USING (location)
