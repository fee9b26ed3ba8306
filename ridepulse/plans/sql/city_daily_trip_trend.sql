-- Per city id and day with dated trips: trips and revenue, and their sums over the trailing 7 calendar days.
WITH d AS (
    SELECT city_id, date, COUNT(trip_id) AS trips, SUM(fare_amount) AS revenue
    FROM fact_trips
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT d.city_id,
       c.city_name,
       d.date,
       d.trips,
       CAST(d.revenue AS DECIMAL(22,2)) AS revenue,
       SUM(d.trips) OVER w AS trailing_trips,
       CAST(SUM(d.revenue) OVER w AS DECIMAL(22,2)) AS trailing_revenue
FROM d
JOIN dim_city c ON c.city_id = d.city_id
WINDOW w AS (PARTITION BY d.city_id ORDER BY d.date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
