WITH ids AS (
    SELECT customer_id, count(*) AS purchases, coalesce(sum(price), 0) AS total_spent
    FROM diner_purchases LEFT JOIN menu USING (product_id)
    WHERE customer_id NOT IN (SELECT customer_id FROM members)
    GROUP BY customer_id
)
SELECT i.customer_id, m.customer_id AS member_id, purchases, total_spent
FROM ids i JOIN members m
    ON translate(trim(i.customer_id), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
     = translate(trim(m.customer_id), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
