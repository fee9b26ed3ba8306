-- Trips, fare per km, fare per trip and share of all trips per city name.
WITH per_name AS (
    SELECT c.city_name,
           COUNT(t.trip_id) AS n,
           CAST(SUM(t.fare_amount) * 100 AS HUGEINT) AS fare_c,
           CAST(SUM(t.distance_travelled_km) * 100 AS HUGEINT) AS km_c
    FROM fact_trips t JOIN dim_city c ON c.city_id = t.city_id
    GROUP BY c.city_name
), tot AS (SELECT SUM(n) AS total FROM per_name)
SELECT city_name,
       n AS total_trips,
       CAST(CAST(sign(fare_c) * sign(km_c) * ((2 * 100 * abs(CAST(fare_c AS HUGEINT)) + abs(CAST(km_c AS HUGEINT))) // (2 * abs(CAST(NULLIF(km_c, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS avg_fare_per_km,
       CAST(CAST(sign(fare_c) * sign(100 * n) * ((2 * 100 * abs(CAST(fare_c AS HUGEINT)) + abs(CAST(100 * n AS HUGEINT))) // (2 * abs(CAST(NULLIF(100 * n, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS avg_fare_per_trip,
       CAST(CAST(sign(100 * n) * sign(total) * ((2 * 100 * abs(CAST(100 * n AS HUGEINT)) + abs(CAST(total AS HUGEINT))) // (2 * abs(CAST(NULLIF(total, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS "%_contribution_to_total_trips"
FROM per_name CROSS JOIN tot
ORDER BY 5 DESC NULLS LAST, city_name NULLS FIRST
