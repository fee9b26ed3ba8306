-- Revenue per city and month that rests on fares above ten times what the city's medians suggest.
WITH judged AS ( -- in hundredths
    SELECT city_id, CAST(fare_amount * 100 AS HUGEINT) AS fare, CAST(distance_travelled_km * 100 AS HUGEINT) AS km
    FROM fact_trips WHERE fare_amount > 0 AND distance_travelled_km > 0
), placed AS (
    SELECT *, COUNT(*) OVER (PARTITION BY city_id) AS n,
           ROW_NUMBER() OVER (PARTITION BY city_id ORDER BY fare) AS fare_place,
           ROW_NUMBER() OVER (PARTITION BY city_id ORDER BY fare * 100000000000000000000 // km) AS rate_place
    FROM judged
), usual AS (
    SELECT f.city_id, f.fare AS usual_fare, r.fare AS rate_fare, r.km AS rate_km
    FROM placed f JOIN placed r ON r.city_id IS NOT DISTINCT FROM f.city_id
    WHERE f.fare_place = (f.n + 1) // 2 AND r.rate_place = (r.n + 1) // 2
), marked AS (
    SELECT t.city_id, CAST(date_trunc('month', t.date) AS DATE) AS month, t.fare_amount,
           COALESCE(t.fare_amount > 0 AND t.distance_travelled_km > 0
                    AND (CAST(t.fare_amount * 100 AS HUGEINT) - 10 * u.usual_fare) * u.rate_km
                        > 10 * u.rate_fare * CAST(t.distance_travelled_km * 100 AS HUGEINT), FALSE) AS suspect
    FROM fact_trips t LEFT JOIN usual u ON u.city_id IS NOT DISTINCT FROM t.city_id
)
SELECT city_id, month, COUNT(*) FILTER (suspect) AS suspect_rows,
       CAST(SUM(fare_amount) FILTER (suspect) AS DECIMAL(22,2)) AS suspect_revenue,
       CAST(SUM(fare_amount) AS DECIMAL(22,2)) AS revenue
FROM marked GROUP BY ALL HAVING suspect_rows > 0
