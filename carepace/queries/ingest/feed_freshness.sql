WITH loads(feed, loaded, happened) AS (
    SELECT 'intake', _ingested_at, intake_ts FROM patient_api_intake
    UNION ALL SELECT 'vip', _ingested_at, arrival_ts FROM vip_arrivals
    UNION ALL SELECT 'outcomes', _ingested_at, event_ts FROM outreach_outcomes_raw
), lags AS (
    SELECT feed, timezone('UTC', loaded)::DATE AS load_date,
           (epoch_us(loaded) - epoch_us(happened)) / 3.6e9 AS lag_hours
    FROM loads
)
SELECT feed, load_date, count(*) AS row_count, count(*) FILTER (lag_hours > 24) AS late_count,
       max(lag_hours) AS max_lag_hours,
       load_date - lag(load_date) OVER (PARTITION BY feed ORDER BY load_date) AS days_since_previous_load
FROM lags
GROUP BY feed, load_date
