-- Revenue per city and month with growth over the same city's previous calendar month.
WITH m AS (
    SELECT t.city_id, CAST(date_trunc('month', t.date) AS DATE) AS month, SUM(t.fare_amount) AS revenue
    FROM fact_trips t
    WHERE t.date IS NOT NULL
    GROUP BY ALL
)
SELECT m.city_id,
       c.city_name,
       m.month,
       CAST(m.revenue AS DECIMAL(22,2)) AS revenue,
       CAST(p.revenue AS DECIMAL(22,2)) AS previous_revenue,
       CAST(CAST(sign(100 * CAST((m.revenue - p.revenue) * 100 AS HUGEINT)) * sign(CAST(p.revenue * 100 AS HUGEINT)) * ((2 * 100 * abs(CAST(100 * CAST((m.revenue - p.revenue) * 100 AS HUGEINT) AS HUGEINT)) + abs(CAST(CAST(p.revenue * 100 AS HUGEINT) AS HUGEINT))) // (2 * abs(CAST(NULLIF(CAST(p.revenue * 100 AS HUGEINT), 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS growth_pct
FROM m
JOIN dim_city c ON c.city_id = m.city_id
LEFT JOIN m p ON p.city_id = m.city_id AND CAST(p.month + INTERVAL 1 MONTH AS DATE) = m.month
