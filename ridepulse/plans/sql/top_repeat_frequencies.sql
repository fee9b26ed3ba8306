-- Per city, the two most common trip-frequency buckets and their combined share.
WITH p AS (
    SELECT city_id, trip_count, SUM(repeat_passenger_count) AS p
    FROM dim_repeat_trip_distribution GROUP BY ALL
), a AS (
    SELECT *,
           SUM(p) OVER (PARTITION BY city_id) AS a,
           DENSE_RANK() OVER (PARTITION BY city_id ORDER BY p DESC NULLS LAST) AS rk
    FROM p
)
SELECT c.city_name,
       string_agg(a.trip_count, ',' ORDER BY a.p DESC NULLS LAST,
                  TRY_CAST(regexp_extract(a.trip_count, '^[0-9]+') AS INTEGER) ASC NULLS LAST,
                  a.trip_count) AS top_2_trip_counts,
       CAST(SUM(CAST(CAST(sign(100 * a.p) * sign(a.a) * ((2 * 100 * abs(CAST(100 * a.p AS HUGEINT)) + abs(CAST(a.a AS HUGEINT))) // (2 * abs(CAST(NULLIF(a.a, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2))) AS VARCHAR) || '%' AS pct_of_passengers
FROM a JOIN dim_city c ON c.city_id = a.city_id
WHERE a.rk <= 2
GROUP BY c.city_name
