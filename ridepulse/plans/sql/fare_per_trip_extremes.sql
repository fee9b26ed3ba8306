-- Cities with the highest and lowest exact fare per trip.
WITH g AS (
    SELECT t.city_id, c.city_name,
           CAST(SUM(t.fare_amount) * 100 AS HUGEINT) AS fare_c,
           COUNT(t.trip_id) AS n,
           CAST(SUM(t.distance_travelled_km) * 100 AS HUGEINT) AS km_c,
           COUNT(t.distance_travelled_km) AS km_n
    FROM fact_trips t JOIN dim_city c ON c.city_id = t.city_id
    GROUP BY t.city_id, c.city_name
), k AS (
    SELECT *, (CAST(fare_c AS HUGEINT) * 1000000000000000000 // CAST(NULLIF(100 * n, 0) AS HUGEINT)) AS f FROM g
), e AS (
    SELECT MAX(f) AS hi, MIN(f) AS lo FROM k
)
SELECT k.city_id,
       k.city_name,
       CAST(CAST(sign(fare_c) * sign(100 * n) * ((2 * 100 * abs(CAST(fare_c AS HUGEINT)) + abs(CAST(100 * n AS HUGEINT))) // (2 * abs(CAST(NULLIF(100 * n, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS average_fare,
       CAST(CAST(sign(km_c) * sign(100 * km_n) * ((2 * 100 * abs(CAST(km_c AS HUGEINT)) + abs(CAST(100 * km_n AS HUGEINT))) // (2 * abs(CAST(NULLIF(100 * km_n, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS average_distance,
       CASE WHEN k.f = e.hi THEN 'HIGHEST' ELSE 'LOWEST' END AS category
FROM k CROSS JOIN e
WHERE k.f = e.hi OR k.f = e.lo
