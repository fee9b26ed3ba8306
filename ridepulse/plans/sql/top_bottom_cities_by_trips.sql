-- Cities with the three highest and three lowest distinct trip counts and their share of all trips.
WITH g AS (
    SELECT city_id, COUNT(trip_id) AS n FROM fact_trips GROUP BY city_id
), r AS (
    SELECT *,
           SUM(n) OVER () AS total,
           DENSE_RANK() OVER (ORDER BY n DESC) AS hi,
           DENSE_RANK() OVER (ORDER BY n ASC) AS lo
    FROM g
)
SELECT c.city_name AS City,
       CAST(CAST(sign(100 * r.n) * sign(r.total) * ((2 * 100 * abs(CAST(100 * r.n AS HUGEINT)) + abs(CAST(r.total AS HUGEINT))) // (2 * abs(CAST(NULLIF(r.total, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) || ' %' AS percent_of_trips
FROM r JOIN dim_city c ON c.city_id = r.city_id
WHERE r.hi <= 3 OR r.lo <= 3
ORDER BY CAST(CAST(sign(100 * r.n) * sign(r.total) * ((2 * 100 * abs(CAST(100 * r.n AS HUGEINT)) + abs(CAST(r.total AS HUGEINT))) // (2 * abs(CAST(NULLIF(r.total, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) DESC
