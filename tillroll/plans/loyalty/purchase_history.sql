WITH bought AS (
    SELECT p.customer_id, order_date, product_name, price, coalesce(join_date <= order_date, false) AS is_member
    FROM diner_purchases p JOIN menu USING (product_id) LEFT JOIN members m ON m.customer_id = p.customer_id
)
SELECT
    *,
    CASE WHEN is_member THEN dense_rank() OVER (PARTITION BY customer_id, is_member ORDER BY order_date) END
        AS member_visit
FROM bought
