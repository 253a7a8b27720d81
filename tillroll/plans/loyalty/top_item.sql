-- Most purchased item name; ties go to the name first in binary order.
SELECT m.product_name, CAST(COUNT(*) AS BIGINT) AS purchase_count
FROM diner_purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY m.product_name
ORDER BY purchase_count DESC, m.product_name ASC
LIMIT 1
