-- Monthly mean passenger rating per city against its rating target, with the gap and city type.
WITH m AS (
    SELECT city_id, CAST(date_trunc('month', date) AS DATE) AS month, SUM(passenger_rating) AS s, COUNT(passenger_rating) AS n
    FROM fact_trips
    WHERE date IS NOT NULL
    GROUP BY ALL
), a AS (
    SELECT city_id, month, CAST(CAST(CAST(sign(s) * sign(n) * ((2 * 100 * abs(CAST(s AS HUGEINT)) + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(NULLIF(n, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS DECIMAL(10,2)) AS avg_passenger_rating FROM m
)
SELECT a.city_id,
       c.city_name,
       CASE WHEN c.city_name IN ('Jaipur', 'Chandigarh', 'Mysore', 'Kochi') THEN 'tourism' WHEN c.city_name IS NOT NULL THEN 'business' END AS city_type,
       a.month,
       a.avg_passenger_rating,
       r.target_avg_passenger_rating,
       CAST(a.avg_passenger_rating - r.target_avg_passenger_rating AS DECIMAL(11,2)) AS gap
FROM a
JOIN city_target_passenger_rating r ON r.city_id = a.city_id
JOIN dim_city c ON c.city_id = a.city_id
