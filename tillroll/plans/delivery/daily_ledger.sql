-- Orders, first-time customers and money by the day of an order's earliest line.
WITH placed AS (SELECT order_id, CAST(min(order_time) AS DATE) AS order_day FROM customer_orders GROUP BY order_id),
priced AS (
    SELECT order_id, sum(CASE pizza_name WHEN 'Meatlovers' THEN 12 WHEN 'Vegetarian' THEN 10 ELSE 0 END) AS revenue
    FROM customer_orders JOIN pizza_names USING (pizza_id) GROUP BY order_id
), picked AS (
    SELECT order_id,
           CAST(0.30 AS DECIMAL(4,2))
           * coalesce(TRY_CAST(nullif(regexp_replace(distance, '[^0-9.]', '', 'g'), '') AS DECIMAL(18,4)), 0) AS pay
    FROM (SELECT DISTINCT * FROM runner_orders) r WHERE pickup_time <> 'null'
), firsts AS (
    SELECT customer_id, min(order_day) AS order_day
    FROM customer_orders JOIN placed USING (order_id) GROUP BY customer_id
), days AS (
    SELECT order_day, count(*) AS orders, count(k.order_id) AS picked_up_orders,
           coalesce(sum(revenue) FILTER (k.order_id IS NOT NULL), 0) AS revenue,
           coalesce(sum(pay) FILTER (revenue IS NOT NULL), 0) AS pay
    FROM placed p LEFT JOIN priced USING (order_id) LEFT JOIN picked k ON k.order_id = p.order_id
    GROUP BY order_day
)
SELECT order_day, orders, (SELECT count(*) FROM firsts f WHERE f.order_day = d.order_day) AS new_customers,
       picked_up_orders, CAST(revenue AS BIGINT) AS revenue, CAST(pay AS DECIMAL(38,6)) AS runner_payment,
       CAST(revenue - pay AS DECIMAL(38,6)) AS profit,
       CAST(sum(revenue - pay) OVER (ORDER BY order_day) AS DECIMAL(38,6)) AS profit_to_date
FROM days d
