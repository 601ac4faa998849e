-- Why each source line is, or is not, in Silver.
WITH priced_lines AS (
    SELECT *, CAST(round(extendedprice * (1 - discount), 4) AS DECIMAL(28, 4)) AS amount
    FROM src_lineitem
), judged AS (
    SELECT amount, CASE
        WHEN o.orderkey IS NULL THEN 'no_order'
        WHEN c.custkey IS NULL THEN 'no_customer'
        WHEN mktsegment IS DISTINCT FROM 'BUILDING' THEN 'other_segment'
        WHEN orderdate IS NULL OR shipdate IS NULL THEN 'no_date'
        WHEN orderdate >= DATE '1995-03-15' THEN 'ordered_later'
        WHEN shipdate <= DATE '1995-03-15' THEN 'already_shipped'
        ELSE 'kept' END AS outcome
    FROM priced_lines
    LEFT JOIN src_orders o USING (orderkey)
    LEFT JOIN src_customer c USING (custkey)
), outcomes AS (
    SELECT unnest(['no_order', 'no_customer', 'other_segment', 'no_date', 'ordered_later',
        'already_shipped', 'kept']) AS outcome
)
SELECT outcome, count(judged.outcome) AS rows_cnt, sum(amount)::DOUBLE AS revenue
FROM outcomes LEFT JOIN judged USING (outcome) GROUP BY outcome
