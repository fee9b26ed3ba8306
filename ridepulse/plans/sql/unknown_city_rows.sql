-- Per table, rows whose city id is NULL or not a city of the dimension.
SELECT 'fact_trips' AS table_name, COUNT(*) AS rows, COUNT(DISTINCT city_id) AS distinct_ids
FROM fact_trips WHERE city_id IS NULL OR city_id NOT IN (SELECT city_id FROM dim_city)
UNION ALL
SELECT 'fact_passenger_summary' AS table_name, COUNT(*) AS rows, COUNT(DISTINCT city_id) AS distinct_ids
FROM fact_passenger_summary WHERE city_id IS NULL OR city_id NOT IN (SELECT city_id FROM dim_city)
UNION ALL
SELECT 'dim_repeat_trip_distribution' AS table_name, COUNT(*) AS rows, COUNT(DISTINCT city_id) AS distinct_ids
FROM dim_repeat_trip_distribution WHERE city_id IS NULL OR city_id NOT IN (SELECT city_id FROM dim_city)
UNION ALL
SELECT 'monthly_target_trips' AS table_name, COUNT(*) AS rows, COUNT(DISTINCT city_id) AS distinct_ids
FROM monthly_target_trips WHERE city_id IS NULL OR city_id NOT IN (SELECT city_id FROM dim_city)
UNION ALL
SELECT 'monthly_target_new_passengers' AS table_name, COUNT(*) AS rows, COUNT(DISTINCT city_id) AS distinct_ids
FROM monthly_target_new_passengers WHERE city_id IS NULL OR city_id NOT IN (SELECT city_id FROM dim_city)
UNION ALL
SELECT 'city_target_passenger_rating' AS table_name, COUNT(*) AS rows, COUNT(DISTINCT city_id) AS distinct_ids
FROM city_target_passenger_rating WHERE city_id IS NULL OR city_id NOT IN (SELECT city_id FROM dim_city)
