-- Groups of city name and passenger type with the highest and lowest mean driver rating.
WITH g AS (
    SELECT c.city_name, t.passenger_type, SUM(t.driver_rating) AS s, COUNT(t.driver_rating) AS n
    FROM fact_trips t JOIN dim_city c ON t.city_id = c.city_id
    GROUP BY c.city_name, t.passenger_type
), m AS (
    SELECT *, CAST(CAST(sign(s) * sign(n) * ((2 * 1000 * abs(CAST(s AS HUGEINT)) + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(NULLIF(n, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.001 AS DECIMAL(20,3)) AS m FROM g
), r AS (
    SELECT *,
           DENSE_RANK() OVER (ORDER BY m DESC NULLS LAST) AS hi,
           DENSE_RANK() OVER (ORDER BY m ASC NULLS FIRST) AS lo
    FROM m
)
SELECT city_name AS City,
       passenger_type,
       CAST(CAST(CAST(sign(CAST(m * 1000 AS HUGEINT)) * sign(1000) * ((2 * 100 * abs(CAST(CAST(m * 1000 AS HUGEINT) AS HUGEINT)) + abs(CAST(1000 AS HUGEINT))) // (2 * abs(CAST(NULLIF(1000, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS DECIMAL(10,2)) AS average_driver_rating
FROM r
WHERE hi = 1 OR lo = 1
ORDER BY 3 DESC NULLS LAST
