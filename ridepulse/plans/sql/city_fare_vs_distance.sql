-- Per city id: mean distance and fare per trip as display text.
WITH g AS (
    SELECT t.city_id, c.city_name,
           CAST(SUM(t.distance_travelled_km) * 100 AS HUGEINT) AS km_c,
           COUNT(t.distance_travelled_km) AS km_n,
           CAST(SUM(t.fare_amount) * 100 AS HUGEINT) AS fare_c,
           COUNT(t.trip_id) AS n
    FROM fact_trips t JOIN dim_city c ON t.city_id = c.city_id
    GROUP BY t.city_id, c.city_name
)
SELECT city_name,
       CAST(CAST(sign(km_c) * sign(100 * km_n) * ((2 * 100 * abs(CAST(km_c AS HUGEINT)) + abs(CAST(100 * km_n AS HUGEINT))) // (2 * abs(CAST(NULLIF(100 * km_n, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) || ' KM' AS average_distance,
       '₹ ' || CAST(CAST(sign(fare_c) * sign(100 * n) * ((2 * 100 * abs(CAST(fare_c AS HUGEINT)) + abs(CAST(100 * n AS HUGEINT))) // (2 * abs(CAST(NULLIF(100 * n, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS average_fare
FROM g
ORDER BY average_fare NULLS FIRST
