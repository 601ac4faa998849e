-- The orders whose total is more than 1 away from their lines' charges.
WITH charges AS (
    SELECT orderkey, round(extendedprice * (1 - discount) * (1 + tax), 6)::DECIMAL(28, 6) AS charge
    FROM src_lineitem
), checked AS (
    SELECT orderkey, totalprice, count(c.orderkey) AS lines_cnt, coalesce(sum(charge), 0) AS charged
    FROM src_orders LEFT JOIN charges c USING (orderkey)
    GROUP BY orderkey, totalprice HAVING count(charge) = count(c.orderkey)
)
SELECT orderkey, totalprice, lines_cnt, charged::DOUBLE AS lines_total,
    (totalprice::DECIMAL(28, 2) - charged)::DOUBLE AS difference
FROM checked WHERE abs(totalprice::DECIMAL(28, 2) - charged) > 1
