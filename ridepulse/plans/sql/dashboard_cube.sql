-- Trip measures for every subset of city, month, day type and passenger type.
WITH t AS (
    SELECT trip_id, city_id, CAST(date_trunc('month', date) AS DATE) AS month,
           CASE WHEN isodow(date) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
           passenger_type, fare_amount, distance_travelled_km, passenger_rating
    FROM fact_trips WHERE city_id IN (SELECT city_id FROM dim_city)
)
SELECT concat_ws(',', CASE WHEN grouping(city_id) = 0 THEN 'city_id' END, CASE WHEN grouping(month) = 0 THEN 'month' END,
                 CASE WHEN grouping(day_type) = 0 THEN 'day_type' END, CASE WHEN grouping(passenger_type) = 0 THEN 'passenger_type' END) AS grouped_by,
       city_id, month, day_type, passenger_type,
       COUNT(trip_id) AS trips, COUNT(DISTINCT trip_id) AS distinct_trips,
       CAST(SUM(fare_amount) AS DECIMAL(22,2)) AS revenue, CAST(SUM(distance_travelled_km) AS DECIMAL(20,2)) AS distance_km,
       CAST(CAST((200 * SUM(passenger_rating) + COUNT(passenger_rating)) // (2 * NULLIF(COUNT(passenger_rating), 0)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2)) AS avg_passenger_rating
FROM t GROUP BY CUBE (city_id, month, day_type, passenger_type)
