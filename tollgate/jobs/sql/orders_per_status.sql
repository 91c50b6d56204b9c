-- Service orders and their cost per day and status (the example caller query).
SELECT order_date, status, count(*) AS orders, sum(total_cost) AS total_cost FROM service_orders GROUP BY order_date, status
