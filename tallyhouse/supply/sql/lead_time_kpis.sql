-- uses: shipment_lead_times
SELECT grain, date_trunc(grain, pickup_date)::DATE AS period_start, count(*) AS shipments,
       count(*) FILTER (is_valid) AS valid_count, count(*) FILTER (lead_days < 0) AS negative_count,
       median(lead_days::DOUBLE) FILTER (is_valid) AS median_days, avg(lead_days) FILTER (is_valid) AS mean_days,
       avg(within_14::INTEGER) FILTER (is_valid) AS share_14, avg(within_7::INTEGER) FILTER (is_valid) AS share_7,
       count(cleared_date) / count(*) AS coverage, coverage >= 0.6 AS is_reliable
FROM (SELECT *, unnest(['week', 'month', 'year']) AS grain FROM shipment_lead_times)
GROUP BY grain, period_start
