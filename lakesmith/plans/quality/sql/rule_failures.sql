-- The source rows that break each rule.
SELECT 'order_customer' AS rule_name, count(*) AS checked_rows,
    count(*) - count(c.custkey) AS failed_rows
FROM src_orders LEFT JOIN src_customer c USING (custkey)
UNION ALL
SELECT 'order_date', count(*), count(*) - count(orderdate) FROM src_orders
UNION ALL
SELECT 'order_has_lines', (SELECT count(*) FROM src_orders), count(*)
FROM src_orders ANTI JOIN src_lineitem USING (orderkey)
UNION ALL
SELECT 'line_order', count(*), count(*) - count(o.orderkey)
FROM src_lineitem LEFT JOIN src_orders o USING (orderkey)
UNION ALL
SELECT 'line_key_unique', (SELECT count(*) FROM src_lineitem),
    count(*) - count(DISTINCT (orderkey, linenumber))
FROM src_lineitem WHERE orderkey IS NOT NULL AND linenumber IS NOT NULL
UNION ALL
SELECT 'line_repeated', count(*),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src_lineitem))
FROM src_lineitem
UNION ALL
SELECT 'line_amounts', count(*), count(*) FILTER (
    extendedprice IS NULL OR extendedprice < 0 OR discount IS NULL OR discount < 0 OR discount > 1)
FROM src_lineitem
UNION ALL
SELECT 'line_shipdate', count(*), count(*) FILTER (shipdate IS NULL OR shipdate < orderdate)
FROM src_lineitem LEFT JOIN src_orders USING (orderkey)
