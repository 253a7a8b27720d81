WITH ordered AS (
    SELECT DISTINCT order_id, pizza_id, pizza_name FROM customer_orders JOIN pizza_names USING (pizza_id)
),
singles AS (SELECT pizza_id, count(*) AS n FROM ordered GROUP BY pizza_id),
pairs AS (
    SELECT
        a.pizza_id AS pizza_id_a, b.pizza_id AS pizza_id_b, a.pizza_name AS pizza_name_a,
        b.pizza_name AS pizza_name_b, count(*) AS orders_both
    FROM ordered a JOIN ordered b ON a.order_id = b.order_id AND a.pizza_id < b.pizza_id
    GROUP BY ALL
)
SELECT
    pairs.*,
    ((20000 * orders_both + a.n) // (2 * a.n))::DECIMAL(20, 0) * 0.01 AS percentage_of_a,
    ((20000 * orders_both + b.n) // (2 * b.n))::DECIMAL(20, 0) * 0.01 AS percentage_of_b,
    ((20000 * orders_both * (SELECT count(DISTINCT order_id) FROM ordered) + a.n * b.n)
        // (2 * a.n * b.n))::DECIMAL(20, 0) * 0.0001 AS lift
FROM pairs JOIN singles a ON a.pizza_id = pizza_id_a JOIN singles b ON b.pizza_id = pizza_id_b
