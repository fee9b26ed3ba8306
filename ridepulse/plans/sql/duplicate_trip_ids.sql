-- Trip ids on two or more rows, with their copies and distinct versions.
WITH d AS (
    SELECT trip_id, date, city_id, passenger_type, distance_travelled_km, fare_amount, passenger_rating, driver_rating, COUNT(*) AS c
    FROM fact_trips WHERE trip_id IS NOT NULL
    GROUP BY ALL
)
SELECT trip_id, CAST(SUM(c) AS BIGINT) AS copies, COUNT(*) AS versions
FROM d GROUP BY trip_id
HAVING SUM(c) >= 2
