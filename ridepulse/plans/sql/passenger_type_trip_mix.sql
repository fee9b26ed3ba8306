-- Per city id and month: trips by passenger type and the new-passenger share.
WITH g AS (
    SELECT t.city_id, CAST(date_trunc('month', t.date) AS DATE) AS month,
           COUNT(t.trip_id) FILTER (WHERE t.passenger_type = 'new') AS new_trips,
           COUNT(t.trip_id) FILTER (WHERE t.passenger_type = 'repeated') AS repeated_trips,
           COUNT(t.trip_id) FILTER (WHERE t.passenger_type IS NULL OR t.passenger_type NOT IN ('new', 'repeated')) AS other_trips
    FROM fact_trips t JOIN dim_city c ON c.city_id = t.city_id
    WHERE t.date IS NOT NULL
    GROUP BY ALL
)
SELECT city_id, month, new_trips, repeated_trips, other_trips,
       CAST(CAST(sign(100 * new_trips) * sign(new_trips + repeated_trips) * ((2 * 100 * abs(CAST(100 * new_trips AS HUGEINT)) + abs(CAST(new_trips + repeated_trips AS HUGEINT))) // (2 * abs(CAST(NULLIF(new_trips + repeated_trips, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS new_share_pct
FROM g
