-- City-months with trips but no usable trip target, or a target row but no trips.
WITH a AS (
    SELECT DISTINCT city_id, CAST(date_trunc('month', date) AS DATE) AS month FROM fact_trips
    WHERE city_id IS NOT NULL AND date IS NOT NULL
), b AS (
    SELECT city_id, month, bool_or(total_target_trips IS NOT NULL) AS has_target
    FROM monthly_target_trips GROUP BY ALL
)
SELECT COALESCE(a.city_id, b.city_id) AS city_id,
       COALESCE(a.month, b.month) AS month,
       a.city_id IS NOT NULL AS has_trips,
       COALESCE(b.has_target, FALSE) AS has_target
FROM a FULL JOIN b ON a.city_id = b.city_id AND a.month = b.month
WHERE NOT (a.city_id IS NOT NULL AND COALESCE(b.has_target, FALSE))
