SELECT l_orderkey, l_quantity, l_shipdate
FROM lineitem
WHERE year(l_shipdate) = 1997
