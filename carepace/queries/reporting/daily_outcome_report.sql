SELECT campaign_id, timezone('UTC', event_ts)::DATE AS event_date, count(*) AS event_count,
       count(*) FILTER (event_type = 'SENT') AS sends, count(*) FILTER (event_type = 'REPLY') AS replies,
       count(*) FILTER (event_type = 'OPT_OUT') AS opt_outs, count(*) FILTER (event_type = 'SCHEDULED') AS bookings,
       count(*) FILTER (event_type = 'RESCHEDULED') AS reschedules,
       count(*) FILTER (event_type = 'CANCELLED') AS cancellations,
       opt_outs / nullif(sends, 0) AS opt_out_rate, bookings / nullif(sends, 0) AS booking_rate
FROM {{curate_outcomes}}
GROUP BY campaign_id, event_date
