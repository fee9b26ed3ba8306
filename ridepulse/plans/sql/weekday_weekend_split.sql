-- Per city name, the share of trips on weekends and on weekdays.
WITH g AS (
    SELECT c.city_name,
           CASE WHEN isodow(t.date) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
           COUNT(t.trip_id) AS n
    FROM fact_trips t JOIN dim_city c ON c.city_id = t.city_id
    GROUP BY ALL
), s AS (
    SELECT *, SUM(n) OVER (PARTITION BY city_name) AS total FROM g
)
SELECT city_name AS City,
       day_type AS Day_Type,
       CAST(CAST(sign(100 * n) * sign(total) * ((2 * 100 * abs(CAST(100 * n AS HUGEINT)) + abs(CAST(total AS HUGEINT))) // (2 * abs(CAST(NULLIF(total, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) || '%' AS percent_of_trips
FROM s
ORDER BY City NULLS FIRST, n DESC
