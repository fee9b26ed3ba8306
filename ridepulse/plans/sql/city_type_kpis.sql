-- Tourism versus business cities: trips, revenue, fare per trip, distance, weekend share and rating.
WITH j AS (
    SELECT CASE WHEN c.city_name IN ('Jaipur', 'Chandigarh', 'Mysore', 'Kochi') THEN 'tourism' ELSE 'business' END AS city_type, t.*
    FROM fact_trips t JOIN dim_city c ON c.city_id = t.city_id
    WHERE c.city_name IS NOT NULL
), g AS (
    SELECT city_type,
           COUNT(trip_id) AS trips,
           COUNT(trip_id) FILTER (WHERE isodow(date) IN (6, 7)) AS weekend_trips,
           SUM(fare_amount) AS revenue,
           CAST(SUM(distance_travelled_km) * 100 AS HUGEINT) AS km_c,
           COUNT(distance_travelled_km) AS km_n,
           SUM(passenger_rating) AS ps,
           COUNT(passenger_rating) AS pn
    FROM j GROUP BY city_type
)
SELECT city_type,
       trips,
       CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(CAST(sign(CAST(revenue * 100 AS HUGEINT)) * sign(100 * trips) * ((2 * 100 * abs(CAST(CAST(revenue * 100 AS HUGEINT) AS HUGEINT)) + abs(CAST(100 * trips AS HUGEINT))) // (2 * abs(CAST(NULLIF(100 * trips, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS fare_per_trip,
       CAST(CAST(sign(km_c) * sign(100 * km_n) * ((2 * 100 * abs(CAST(km_c AS HUGEINT)) + abs(CAST(100 * km_n AS HUGEINT))) // (2 * abs(CAST(NULLIF(100 * km_n, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS avg_distance,
       CAST(CAST(sign(100 * weekend_trips) * sign(trips) * ((2 * 100 * abs(CAST(100 * weekend_trips AS HUGEINT)) + abs(CAST(trips AS HUGEINT))) // (2 * abs(CAST(NULLIF(trips, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS weekend_pct,
       CAST(CAST(CAST(sign(ps) * sign(pn) * ((2 * 100 * abs(CAST(ps AS HUGEINT)) + abs(CAST(pn AS HUGEINT))) // (2 * abs(CAST(NULLIF(pn, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS DECIMAL(10,2)) AS avg_passenger_rating
FROM g
