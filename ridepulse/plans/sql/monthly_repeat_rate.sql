-- Repeat-passenger rate of every summary row.
SELECT c.city_name,
       monthname(s.month) AS month_name,
       s.total_passengers,
       s.repeat_passengers,
       CAST(CAST(sign(100 * s.repeat_passengers) * sign(s.total_passengers) * ((2 * 100 * abs(CAST(100 * s.repeat_passengers AS HUGEINT)) + abs(CAST(s.total_passengers AS HUGEINT))) // (2 * abs(CAST(NULLIF(s.total_passengers, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) || ' %' AS monthly_repeat_passengers_rate
FROM fact_passenger_summary s JOIN dim_city c ON c.city_id = s.city_id
ORDER BY c.city_name NULLS FIRST, month(s.month)
