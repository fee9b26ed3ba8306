-- Cities with the two highest and two lowest distinct overall repeat rates.
WITH g AS (
    SELECT c.city_name, SUM(s.repeat_passengers) AS r, SUM(s.total_passengers) AS t
    FROM fact_passenger_summary s JOIN dim_city c ON c.city_id = s.city_id
    GROUP BY c.city_name
), k AS (
    SELECT *, (CAST(100 * r AS HUGEINT) * 1000000000000000000 // CAST(NULLIF(t, 0) AS HUGEINT)) AS rate FROM g
), d AS (
    SELECT *,
           DENSE_RANK() OVER (ORDER BY rate DESC NULLS LAST) AS hi,
           DENSE_RANK() OVER (ORDER BY rate ASC NULLS FIRST) AS lo
    FROM k
)
SELECT city_name, CAST(CAST(sign(100 * r) * sign(t) * ((2 * 100 * abs(CAST(100 * r AS HUGEINT)) + abs(CAST(t AS HUGEINT))) // (2 * abs(CAST(NULLIF(t, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) || ' %' AS repeat_rate
FROM d
WHERE hi <= 2 OR lo <= 2
