-- Cities with the three highest and three lowest distinct new-passenger totals.
WITH g AS (
    SELECT c.city_name, SUM(s.new_passengers) AS total
    FROM fact_passenger_summary s JOIN dim_city c ON c.city_id = s.city_id
    GROUP BY c.city_name
), r AS (
    SELECT *,
           DENSE_RANK() OVER (ORDER BY total DESC NULLS LAST) AS hi,
           DENSE_RANK() OVER (ORDER BY total ASC NULLS FIRST) AS lo
    FROM g
)
SELECT city_name,
       CAST(total AS BIGINT) AS total_new_passengers,
       CASE WHEN hi <= 3 THEN 'TOP-3' ELSE 'BOTTOM-3' END AS city_category
FROM r
WHERE hi <= 3 OR lo <= 3
ORDER BY total DESC NULLS LAST, city_name NULLS FIRST
