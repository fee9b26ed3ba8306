-- Trips and revenue per city and month, before and after the repair of mis-keyed and re-sent trips.
WITH k AS (
    SELECT translate(trim(city_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain, MIN(city_id) AS right_id
    FROM dim_city GROUP BY ALL HAVING COUNT(*) = 1
), t AS (
    SELECT *, translate(trim(city_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain_id,
           translate(trim(passenger_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain_type
    FROM fact_trips
), r AS (
    SELECT DISTINCT t.trip_id, t.date, CASE WHEN t.city_id IN (SELECT city_id FROM dim_city) THEN t.city_id ELSE COALESCE(k.right_id, t.city_id) END AS city_id,
           CASE WHEN plain_type IN ('new', 'repeated') THEN plain_type ELSE t.passenger_type END AS passenger_type,
           t.distance_travelled_km, t.fare_amount, t.passenger_rating, t.driver_rating
    FROM t LEFT JOIN k ON k.plain = t.plain_id
), a AS (
    SELECT city_id, CAST(date_trunc('month', date) AS DATE) AS month, trip_id IS NOT NULL AS named, fare_amount, 1 AS reported, 0 AS restated FROM fact_trips WHERE date IS NOT NULL
    UNION ALL
    SELECT city_id, CAST(date_trunc('month', date) AS DATE), trip_id IS NOT NULL, fare_amount, 0, 1 FROM r WHERE date IS NOT NULL
)
SELECT city_id, month,
       CAST(COUNT(*) FILTER (named AND reported = 1) AS BIGINT) AS reported_trips, CAST(COUNT(*) FILTER (named AND restated = 1) AS BIGINT) AS restated_trips,
       CAST(COALESCE(SUM(fare_amount) FILTER (reported = 1), 0) AS DECIMAL(22,2)) AS reported_revenue,
       CAST(COALESCE(SUM(fare_amount) FILTER (restated = 1), 0) AS DECIMAL(22,2)) AS restated_revenue
FROM a GROUP BY ALL
