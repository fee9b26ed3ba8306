-- Overall repeat-passenger rate per city name, a ratio of sums.
WITH g AS (
    SELECT c.city_name, SUM(s.total_passengers) AS t, SUM(s.repeat_passengers) AS r
    FROM fact_passenger_summary s JOIN dim_city c ON c.city_id = s.city_id
    GROUP BY c.city_name
)
SELECT city_name,
       CAST(t AS BIGINT) AS total_passengers,
       CAST(r AS BIGINT) AS repeat_passengers,
       CAST(CAST(sign(100 * r) * sign(t) * ((2 * 100 * abs(CAST(100 * r AS HUGEINT)) + abs(CAST(t AS HUGEINT))) // (2 * abs(CAST(NULLIF(t, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) || ' %' AS overall_repeat_passenger_rate
FROM g
ORDER BY (CAST(100 * r AS HUGEINT) * 1000000000000000000 // CAST(NULLIF(t, 0) AS HUGEINT)) DESC NULLS LAST, city_name NULLS FIRST
