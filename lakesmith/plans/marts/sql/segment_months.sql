-- Customers, orders and revenue by segment and order month.
WITH priced_lines AS (
    SELECT *, CAST(round(extendedprice * (1 - discount), 4) AS DECIMAL(28, 4)) AS amount
    FROM src_lineitem
)
SELECT mktsegment, strftime(orderdate, '%Y-%m') AS order_month,
    count(DISTINCT o.custkey) AS customers_cnt, count(DISTINCT o.orderkey) AS orders_cnt,
    count(l.orderkey) AS lines_cnt, sum(amount)::DOUBLE AS revenue,
    (sum(amount) FILTER (shipdate > DATE '1995-03-15'))::DOUBLE AS unshipped_revenue
FROM src_orders o
LEFT JOIN src_customer USING (custkey)
LEFT JOIN priced_lines l USING (orderkey)
WHERE orderdate IS NOT NULL
GROUP BY ALL
