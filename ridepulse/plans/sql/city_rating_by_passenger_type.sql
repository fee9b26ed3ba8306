-- Trips and mean ratings for every city name and passenger type.
SELECT c.city_name,
       t.passenger_type,
       COUNT(t.trip_id) AS trips,
       CAST(CAST(CAST(sign(SUM(t.passenger_rating)) * sign(COUNT(t.passenger_rating)) * ((2 * 100 * abs(CAST(SUM(t.passenger_rating) AS HUGEINT)) + abs(CAST(COUNT(t.passenger_rating) AS HUGEINT))) // (2 * abs(CAST(NULLIF(COUNT(t.passenger_rating), 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS DECIMAL(10,2)) AS avg_passenger_rating,
       CAST(CAST(CAST(sign(SUM(t.driver_rating)) * sign(COUNT(t.driver_rating)) * ((2 * 100 * abs(CAST(SUM(t.driver_rating) AS HUGEINT)) + abs(CAST(COUNT(t.driver_rating) AS HUGEINT))) // (2 * abs(CAST(NULLIF(COUNT(t.driver_rating), 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS DECIMAL(10,2)) AS avg_driver_rating
FROM fact_trips t JOIN dim_city c ON c.city_id = t.city_id
GROUP BY c.city_name, t.passenger_type
