-- Months judged, months above target and the longest unbroken run of months below it, per city and metric.
WITH m AS (
    SELECT city_id, CAST(date_trunc('month', date) AS DATE) AS month, COUNT(trip_id) AS trips, SUM(passenger_rating) AS s, COUNT(passenger_rating) AS n
    FROM fact_trips WHERE date IS NOT NULL GROUP BY ALL
), j AS (
    SELECT m.city_id, 'trips' AS metric, m.month, m.trips > t.total_target_trips AS above
    FROM m JOIN (SELECT DISTINCT * FROM monthly_target_trips) t ON t.city_id = m.city_id AND t.month = m.month
    UNION ALL
    SELECT s.city_id, 'new_passengers', s.month, s.new_passengers > t.target_new_passengers
    FROM (SELECT DISTINCT city_id, month, new_passengers FROM fact_passenger_summary) s
    JOIN (SELECT DISTINCT * FROM monthly_target_new_passengers) t ON t.city_id = s.city_id AND t.month = s.month
    UNION ALL
    SELECT m.city_id, 'passenger_rating', m.month, m.s > t.target_avg_passenger_rating * m.n
    FROM m JOIN city_target_passenger_rating t ON t.city_id = m.city_id WHERE m.n > 0
), k AS (
    SELECT * FROM j WHERE above IS NOT NULL
), b AS ( -- months below, with the number of their run
    SELECT city_id, metric, year(month) * 12 + month(month) - ROW_NUMBER() OVER (PARTITION BY city_id, metric ORDER BY month) AS run FROM k WHERE NOT above
), l AS (
    SELECT city_id, metric, MAX(months) AS longest FROM (SELECT city_id, metric, run, COUNT(*) AS months FROM b GROUP BY ALL) GROUP BY ALL
)
SELECT k.city_id, c.city_name, k.metric, COUNT(*) AS months_judged, COUNT(*) FILTER (above) AS months_above, COALESCE(MAX(l.longest), 0) AS longest_below_run
FROM k JOIN dim_city c ON c.city_id = k.city_id LEFT JOIN l ON l.city_id = k.city_id AND l.metric = k.metric
GROUP BY k.city_id, c.city_name, k.metric
