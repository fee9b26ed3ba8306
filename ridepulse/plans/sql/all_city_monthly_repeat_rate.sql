-- Repeat-passenger rate per month over all summary rows.
SELECT month,
       CAST(SUM(total_passengers) AS BIGINT) AS total_passengers,
       CAST(SUM(repeat_passengers) AS BIGINT) AS repeat_passengers,
       CAST(CAST(sign(100 * SUM(repeat_passengers)) * sign(SUM(total_passengers)) * ((2 * 100 * abs(CAST(100 * SUM(repeat_passengers) AS HUGEINT)) + abs(CAST(SUM(total_passengers) AS HUGEINT))) // (2 * abs(CAST(NULLIF(SUM(total_passengers), 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS repeat_rate
FROM fact_passenger_summary
GROUP BY month
