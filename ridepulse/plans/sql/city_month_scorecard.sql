-- One row per city id and month with trips: activity, passengers and targets.
WITH act AS (
    SELECT t.city_id, CAST(date_trunc('month', t.date) AS DATE) AS month,
           COUNT(t.trip_id) AS trips,
           SUM(t.fare_amount) AS revenue,
           SUM(t.distance_travelled_km) AS distance_km,
           SUM(t.passenger_rating) AS ps, COUNT(t.passenger_rating) AS pn,
           SUM(t.driver_rating) AS ds, COUNT(t.driver_rating) AS dn
    FROM fact_trips t
    WHERE t.date IS NOT NULL
    GROUP BY ALL
), s AS (SELECT DISTINCT city_id, month, new_passengers, repeat_passengers, total_passengers FROM fact_passenger_summary),
   tt AS (SELECT DISTINCT city_id, month, total_target_trips FROM monthly_target_trips),
   tn AS (SELECT DISTINCT city_id, month, target_new_passengers FROM monthly_target_new_passengers)
SELECT a.city_id,
       c.city_name,
       a.month,
       a.trips,
       CAST(a.revenue AS DECIMAL(22,2)) AS revenue,
       CAST(a.distance_km AS DECIMAL(20,2)) AS distance_km,
       CAST(CAST(CAST(sign(a.ps) * sign(a.pn) * ((2 * 100 * abs(CAST(a.ps AS HUGEINT)) + abs(CAST(a.pn AS HUGEINT))) // (2 * abs(CAST(NULLIF(a.pn, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS DECIMAL(10,2)) AS avg_passenger_rating,
       CAST(CAST(CAST(sign(a.ds) * sign(a.dn) * ((2 * 100 * abs(CAST(a.ds AS HUGEINT)) + abs(CAST(a.dn AS HUGEINT))) // (2 * abs(CAST(NULLIF(a.dn, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS DECIMAL(10,2)) AS avg_driver_rating,
       s.new_passengers,
       s.repeat_passengers,
       s.total_passengers,
       tt.total_target_trips AS target_trips,
       tn.target_new_passengers
FROM act a
JOIN dim_city c ON c.city_id = a.city_id
LEFT JOIN s ON s.city_id = a.city_id AND s.month = a.month
LEFT JOIN tt ON tt.city_id = a.city_id AND tt.month = a.month
LEFT JOIN tn ON tn.city_id = a.city_id AND tn.month = a.month
