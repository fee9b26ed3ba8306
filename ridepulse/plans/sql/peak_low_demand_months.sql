-- Each city's peak and low month by trip count, folded per city name.
WITH g AS (
    SELECT city_id, monthname(date) AS month_name, COUNT(trip_id) AS n
    FROM fact_trips GROUP BY ALL
), r AS (
    SELECT *,
           DENSE_RANK() OVER (PARTITION BY city_id ORDER BY n DESC) AS hi,
           DENSE_RANK() OVER (PARTITION BY city_id ORDER BY n ASC) AS lo
    FROM g
)
SELECT c.city_name,
       MAX(CASE WHEN r.hi = 1 THEN r.month_name END) AS peak_month,
       MAX(CASE WHEN r.lo = 1 THEN r.month_name END) AS low_month
FROM r JOIN dim_city c ON c.city_id = r.city_id
WHERE r.hi = 1 OR r.lo = 1
GROUP BY c.city_name
ORDER BY c.city_name NULLS FIRST
