-- Each summary row's repeat rate beside its city name's overall repeat rate.
WITH j AS (
    SELECT c.city_name, s.month, s.total_passengers, s.repeat_passengers,
           SUM(s.repeat_passengers) OVER (PARTITION BY c.city_name) AS city_r,
           SUM(s.total_passengers) OVER (PARTITION BY c.city_name) AS city_t
    FROM fact_passenger_summary s JOIN dim_city c ON c.city_id = s.city_id
)
SELECT city_name,
       monthname(month) AS month_name,
       total_passengers,
       repeat_passengers,
       CAST(CAST(sign(100 * repeat_passengers) * sign(total_passengers) * ((2 * 100 * abs(CAST(100 * repeat_passengers AS HUGEINT)) + abs(CAST(total_passengers AS HUGEINT))) // (2 * abs(CAST(NULLIF(total_passengers, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) || ' %' AS monthly_repeat_passengers_rate,
       CAST(CAST(sign(100 * city_r) * sign(city_t) * ((2 * 100 * abs(CAST(100 * city_r AS HUGEINT)) + abs(CAST(city_t AS HUGEINT))) // (2 * abs(CAST(NULLIF(city_t, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) || ' %' AS city_repeat_passengers_rate
FROM j
ORDER BY city_name NULLS FIRST, month(month)
