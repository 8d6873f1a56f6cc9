-- uses: unconfirmed_deliveries
SELECT customer_id, currency, max(customer_name) AS customer_name, count(*) AS line_count,
       count(*) FILTER (is_price_anomaly) AS anomaly_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(amount) FILTER (NOT is_price_anomaly), 0)::DECIMAL(18, 2) AS open_amount
FROM unconfirmed_deliveries
GROUP BY customer_id, currency
