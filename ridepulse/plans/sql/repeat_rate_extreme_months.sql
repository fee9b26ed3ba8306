-- Each city's summary months with its highest and lowest repeat rate.
WITH k AS (
    SELECT city_id, month, repeat_passengers, total_passengers,
           (CAST(100 * repeat_passengers AS HUGEINT) * 1000000000000000000 // CAST(NULLIF(total_passengers, 0) AS HUGEINT)) AS rate
    FROM fact_passenger_summary
), d AS (
    SELECT *,
           DENSE_RANK() OVER (PARTITION BY city_id ORDER BY rate DESC NULLS LAST) AS hi,
           DENSE_RANK() OVER (PARTITION BY city_id ORDER BY rate ASC NULLS FIRST) AS lo
    FROM k
)
SELECT c.city_name,
       monthname(d.month) AS month_name,
       CAST(CAST(sign(100 * d.repeat_passengers) * sign(d.total_passengers) * ((2 * 100 * abs(CAST(100 * d.repeat_passengers AS HUGEINT)) + abs(CAST(d.total_passengers AS HUGEINT))) // (2 * abs(CAST(NULLIF(d.total_passengers, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) || ' %' AS repeat_passenger_rate
FROM d JOIN dim_city c ON c.city_id = d.city_id
WHERE d.hi = 1 OR d.lo = 1
ORDER BY c.city_name NULLS FIRST, CAST(CAST(sign(100 * d.repeat_passengers) * sign(d.total_passengers) * ((2 * 100 * abs(CAST(100 * d.repeat_passengers AS HUGEINT)) + abs(CAST(d.total_passengers AS HUGEINT))) // (2 * abs(CAST(NULLIF(d.total_passengers, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) DESC NULLS LAST
