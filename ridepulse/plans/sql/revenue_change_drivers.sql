-- Revenue change of each city over the previous calendar month, split into trips, distance and fare effects.
WITH m AS (
    SELECT city_id, CAST(date_trunc('month', date) AS DATE) AS month, CAST(COUNT(*) AS HUGEINT) AS n,
           CAST(SUM(distance_travelled_km) * 100 AS HUGEINT) AS d, CAST(SUM(fare_amount) * 100 AS HUGEINT) AS r
    FROM fact_trips
    WHERE trip_id IS NOT NULL AND date IS NOT NULL AND distance_travelled_km IS NOT NULL AND fare_amount IS NOT NULL
    GROUP BY ALL
), p AS (
    SELECT m.*, q.n AS n0, q.d AS d0, q.r AS r0
    FROM m JOIN m q ON q.city_id = m.city_id AND CAST(q.month + INTERVAL 1 MONTH AS DATE) = m.month
), e AS ( -- numerators and positive denominators, in hundredths
    SELECT *, (n - n0) * r0 AS tn, n0 AS td,
           r0 * (d * n0 - n * d0) * sign(d0) AS dn, NULLIF(abs(d0), 0) * n0 AS dd,
           (r * d0 - d * r0) * sign(d0) AS fn, NULLIF(abs(d0), 0) AS fd
    FROM p
)
SELECT e.city_id, c.city_name, e.month,
       CAST((r - r0) * 0.01 AS DECIMAL(22,2)) AS revenue_change,
       CAST(CAST(sign(tn) * ((2 * abs(tn) + td) // (2 * td)) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(22,2)) AS trips_effect,
       CAST(CAST(sign(dn) * ((2 * abs(dn) + dd) // (2 * dd)) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(22,2)) AS distance_effect,
       CAST(CAST(sign(fn) * ((2 * abs(fn) + fd) // (2 * fd)) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(22,2)) AS fare_effect
FROM e JOIN dim_city c ON c.city_id = e.city_id
