-- Per city name, each trip-frequency bucket's share of all repeat passengers.
WITH j AS (
    SELECT c.city_name, d.trip_count, d.repeat_passenger_count AS cnt
    FROM dim_repeat_trip_distribution d JOIN dim_city c ON c.city_id = d.city_id
), g AS (
    SELECT city_name,
           SUM(cnt) AS d,
           SUM(CASE WHEN trip_count = '2-Trips' THEN cnt ELSE 0 END) AS b2,
           SUM(CASE WHEN trip_count = '3-Trips' THEN cnt ELSE 0 END) AS b3,
           SUM(CASE WHEN trip_count = '4-Trips' THEN cnt ELSE 0 END) AS b4,
           SUM(CASE WHEN trip_count = '5-Trips' THEN cnt ELSE 0 END) AS b5,
           SUM(CASE WHEN trip_count = '6-Trips' THEN cnt ELSE 0 END) AS b6,
           SUM(CASE WHEN trip_count = '7-Trips' THEN cnt ELSE 0 END) AS b7,
           SUM(CASE WHEN trip_count = '8-Trips' THEN cnt ELSE 0 END) AS b8,
           SUM(CASE WHEN trip_count = '9-Trips' THEN cnt ELSE 0 END) AS b9,
           SUM(CASE WHEN trip_count = '10-Trips' THEN cnt ELSE 0 END) AS b10
    FROM j GROUP BY city_name
)
SELECT city_name,
       CAST(CAST(sign(100 * b2) * sign(d) * ((2 * 100 * abs(CAST(100 * b2 AS HUGEINT)) + abs(CAST(d AS HUGEINT))) // (2 * abs(CAST(NULLIF(d, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) || ' %' AS "2_Trips",
       CAST(CAST(sign(100 * b3) * sign(d) * ((2 * 100 * abs(CAST(100 * b3 AS HUGEINT)) + abs(CAST(d AS HUGEINT))) // (2 * abs(CAST(NULLIF(d, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) || ' %' AS "3_Trips",
       CAST(CAST(sign(100 * b4) * sign(d) * ((2 * 100 * abs(CAST(100 * b4 AS HUGEINT)) + abs(CAST(d AS HUGEINT))) // (2 * abs(CAST(NULLIF(d, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) || ' %' AS "4_Trips",
       CAST(CAST(sign(100 * b5) * sign(d) * ((2 * 100 * abs(CAST(100 * b5 AS HUGEINT)) + abs(CAST(d AS HUGEINT))) // (2 * abs(CAST(NULLIF(d, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) || ' %' AS "5_Trips",
       CAST(CAST(sign(100 * b6) * sign(d) * ((2 * 100 * abs(CAST(100 * b6 AS HUGEINT)) + abs(CAST(d AS HUGEINT))) // (2 * abs(CAST(NULLIF(d, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) || ' %' AS "6_Trips",
       CAST(CAST(sign(100 * b7) * sign(d) * ((2 * 100 * abs(CAST(100 * b7 AS HUGEINT)) + abs(CAST(d AS HUGEINT))) // (2 * abs(CAST(NULLIF(d, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) || ' %' AS "7_Trips",
       CAST(CAST(sign(100 * b8) * sign(d) * ((2 * 100 * abs(CAST(100 * b8 AS HUGEINT)) + abs(CAST(d AS HUGEINT))) // (2 * abs(CAST(NULLIF(d, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) || ' %' AS "8_Trips",
       CAST(CAST(sign(100 * b9) * sign(d) * ((2 * 100 * abs(CAST(100 * b9 AS HUGEINT)) + abs(CAST(d AS HUGEINT))) // (2 * abs(CAST(NULLIF(d, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) || ' %' AS "9_Trips",
       CAST(CAST(sign(100 * b10) * sign(d) * ((2 * 100 * abs(CAST(100 * b10 AS HUGEINT)) + abs(CAST(d AS HUGEINT))) // (2 * abs(CAST(NULLIF(d, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) || ' %' AS "10_Trips"
FROM g
