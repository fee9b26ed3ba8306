-- Rows per quality status; each row takes the first status that applies.
WITH n AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY trip_id, date, city_id, passenger_type, distance_travelled_km, fare_amount, passenger_rating, driver_rating) AS copy_no
    FROM fact_trips
), v AS (
    SELECT trip_id, COUNT(*) AS versions
    FROM (SELECT DISTINCT trip_id, date, city_id, passenger_type, distance_travelled_km, fare_amount, passenger_rating, driver_rating FROM fact_trips WHERE trip_id IS NOT NULL)
    GROUP BY trip_id
), s AS (
    SELECT CASE
             WHEN n.trip_id IS NULL THEN 'null_trip_id'
             WHEN n.copy_no > 1 THEN 'repeated_row'
             WHEN v.versions > 1 THEN 'conflicting_trip_id'
             WHEN n.city_id IS NULL OR n.city_id NOT IN (SELECT city_id FROM dim_city) THEN 'unknown_city'
             WHEN n.date IS NULL THEN 'null_date'
             WHEN n.distance_travelled_km < 0 OR n.fare_amount < 0 THEN 'negative_measure'
             ELSE 'clean'
           END AS status
    FROM n LEFT JOIN v ON v.trip_id = n.trip_id
)
SELECT status, COUNT(*) AS rows FROM s GROUP BY status
