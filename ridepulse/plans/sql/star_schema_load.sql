-- Rows of each loaded table and its namespace.
SELECT 'fact_trips' AS table_name, 'main' AS namespace, COUNT(*) AS rows FROM fact_trips
UNION ALL
SELECT 'dim_city' AS table_name, 'main' AS namespace, COUNT(*) AS rows FROM dim_city
UNION ALL
SELECT 'fact_passenger_summary' AS table_name, 'main' AS namespace, COUNT(*) AS rows FROM fact_passenger_summary
UNION ALL
SELECT 'dim_repeat_trip_distribution' AS table_name, 'main' AS namespace, COUNT(*) AS rows FROM dim_repeat_trip_distribution
UNION ALL
SELECT 'monthly_target_trips' AS table_name, 'targets' AS namespace, COUNT(*) AS rows FROM monthly_target_trips
UNION ALL
SELECT 'monthly_target_new_passengers' AS table_name, 'targets' AS namespace, COUNT(*) AS rows FROM monthly_target_new_passengers
UNION ALL
SELECT 'city_target_passenger_rating' AS table_name, 'targets' AS namespace, COUNT(*) AS rows FROM city_target_passenger_rating
