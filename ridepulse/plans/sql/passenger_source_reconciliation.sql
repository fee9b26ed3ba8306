-- Trips, passenger summary and repeat distribution side by side, per city and month of any of them.
WITH t AS (
    SELECT city_id, CAST(date_trunc('month', date) AS DATE) AS month, COUNT(trip_id) AS trips
    FROM fact_trips WHERE city_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
), s AS (
    SELECT DISTINCT city_id, month, new_passengers, repeat_passengers FROM fact_passenger_summary
), d AS (
    SELECT city_id, month, CAST(SUM(repeat_passenger_count) AS BIGINT) AS passengers,
           CAST(SUM(COALESCE(TRY_CAST(regexp_extract(trip_count, '^[0-9]+') AS BIGINT), 0) * repeat_passenger_count) AS BIGINT) AS repeat_trips
    FROM (SELECT DISTINCT * FROM dim_repeat_trip_distribution) GROUP BY ALL
), k AS (
    SELECT city_id, month FROM t UNION SELECT city_id, month FROM s UNION SELECT city_id, month FROM d
)
SELECT k.city_id, k.month, COALESCE(t.trips, 0) AS trips, s.repeat_passengers AS summary_repeat, d.passengers AS distribution_repeat,
       s.new_passengers + d.repeat_trips AS least_trips, d.passengers - s.repeat_passengers AS repeat_gap,
       COALESCE(t.trips, 0) - (s.new_passengers + d.repeat_trips) AS trips_gap
FROM k LEFT JOIN t USING (city_id, month) LEFT JOIN s USING (city_id, month) LEFT JOIN d USING (city_id, month)
