-- The lines for which the delete's condition is false or unknown.
SELECT orderkey, linenumber, extendedprice, discount, returnflag, shipdate
FROM src_lineitem WHERE (discount > 0.10 OR returnflag = 'R') IS NOT TRUE
