WITH hourly AS (
  SELECT to_date(time) AS event_day, hour(time) AS event_hour, estimatedbackfillrevenue AS revenue
  FROM ad_data
)
SELECT event_day, event_hour, sum(revenue)
FROM hourly
GROUP BY ALL
ORDER BY event_day, event_hour
