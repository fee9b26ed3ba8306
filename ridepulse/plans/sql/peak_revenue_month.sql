-- Each city's highest-revenue month and its share of the city's revenue.
WITH m AS (
    SELECT city_id, CAST(date_trunc('month', date) AS DATE) AS month, SUM(fare_amount) AS revenue
    FROM fact_trips GROUP BY ALL
), r AS (
    SELECT *,
           DENSE_RANK() OVER (PARTITION BY city_id ORDER BY revenue DESC NULLS LAST) AS rk,
           SUM(revenue) OVER (PARTITION BY city_id) AS city_revenue
    FROM m
)
SELECT c.city_name,
       monthname(r.month) AS highest_revenue_month,
       CAST(r.revenue AS DECIMAL(22,2)) AS revenue,
       CAST(CAST(sign(CAST(r.revenue * 100 AS HUGEINT) * 100) * sign(CAST(r.city_revenue * 100 AS HUGEINT)) * ((2 * 100 * abs(CAST(CAST(r.revenue * 100 AS HUGEINT) * 100 AS HUGEINT)) + abs(CAST(CAST(r.city_revenue * 100 AS HUGEINT) AS HUGEINT))) // (2 * abs(CAST(NULLIF(CAST(r.city_revenue * 100 AS HUGEINT), 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) || ' %' AS percent_contribution
FROM r JOIN dim_city c ON c.city_id = r.city_id
WHERE r.rk = 1
