-- Monthly new passengers against target for business cities.
SELECT c.city_name,
       monthname(s.month) AS month,
       s.new_passengers AS np,
       t.target_new_passengers AS tnp,
       CAST(CAST(sign(100 * (CAST(s.new_passengers AS HUGEINT) - t.target_new_passengers)) * sign(s.new_passengers) * ((2 * 100 * abs(CAST(100 * (CAST(s.new_passengers AS HUGEINT) - t.target_new_passengers) AS HUGEINT)) + abs(CAST(s.new_passengers AS HUGEINT))) // (2 * abs(CAST(NULLIF(s.new_passengers, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS pct_difference
FROM fact_passenger_summary s
JOIN monthly_target_new_passengers t ON t.city_id = s.city_id AND t.month = s.month
JOIN dim_city c ON c.city_id = s.city_id
WHERE c.city_name NOT IN ('Jaipur', 'Chandigarh', 'Mysore', 'Kochi')
ORDER BY c.city_name NULLS FIRST, month(s.month)
