-- Summary city-months that repeat, do not add up, or name an unknown city.
WITH g AS (
    SELECT city_id, month,
           COUNT(*) AS copies,
           bool_or(new_passengers IS NULL OR repeat_passengers IS NULL OR total_passengers IS NULL
                   OR new_passengers + repeat_passengers <> total_passengers) AS bad_sum
    FROM fact_passenger_summary GROUP BY ALL
)
SELECT city_id, month, copies, bad_sum,
       city_id NOT IN (SELECT city_id FROM dim_city) AS unknown_city
FROM g
WHERE copies > 1 OR bad_sum OR city_id NOT IN (SELECT city_id FROM dim_city)
