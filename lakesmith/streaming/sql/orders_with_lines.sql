-- The lines that ship within 120 days of their order.
SELECT orderkey, custkey, orderdate, linenumber, shipdate,
    (shipdate - orderdate)::INTEGER AS days_to_ship, extendedprice * (1 - discount) AS line_revenue
FROM src_orders JOIN src_lineitem USING (orderkey)
WHERE shipdate - orderdate BETWEEN 0 AND 120
