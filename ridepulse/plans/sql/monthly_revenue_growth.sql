-- Revenue per month of the year with the previous group's revenue and the growth rate.
WITH m AS (
    SELECT month(date) AS month_no, monthname(date) AS month, SUM(fare_amount) AS revenue
    FROM fact_trips GROUP BY ALL
), l AS (
    SELECT *, LAG(revenue, 1, 0) OVER (ORDER BY month_no ASC NULLS FIRST) AS prev FROM m
)
SELECT month,
       CAST(CAST(sign(CAST(prev * 100 AS HUGEINT)) * sign(1000000000) * ((2 * 100 * abs(CAST(CAST(prev * 100 AS HUGEINT) AS HUGEINT)) + abs(CAST(1000000000 AS HUGEINT))) // (2 * abs(CAST(NULLIF(1000000000, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) || ' Cr' AS previous_month_revenue,
       CAST(CAST(sign(CAST(revenue * 100 AS HUGEINT)) * sign(1000000000) * ((2 * 100 * abs(CAST(CAST(revenue * 100 AS HUGEINT) AS HUGEINT)) + abs(CAST(1000000000 AS HUGEINT))) // (2 * abs(CAST(NULLIF(1000000000, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) || ' Cr' AS current_month_revenue,
       CASE WHEN prev = 0 THEN NULL
            ELSE CAST(CAST(sign(100 * CAST((revenue - prev) * 100 AS HUGEINT)) * sign(CAST(prev * 100 AS HUGEINT)) * ((2 * 100 * abs(CAST(100 * CAST((revenue - prev) * 100 AS HUGEINT) AS HUGEINT)) + abs(CAST(CAST(prev * 100 AS HUGEINT) AS HUGEINT))) // (2 * abs(CAST(NULLIF(CAST(prev * 100 AS HUGEINT), 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) || ' %'
       END AS monthly_growth_rate
FROM l
