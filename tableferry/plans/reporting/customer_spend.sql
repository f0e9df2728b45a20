-- Per customer of the given orders: their number, total, and average cut at six decimals.
SELECT customer_id, count(*) AS orders, sum(order_amount) AS spend,
       ((spend * 100)::HUGEINT * 10000 // nullif(count(order_amount), 0))::DECIMAL(30, 0)
           * 0.000001 AS average
FROM $input
GROUP BY customer_id
