SELECT r_name AS region_name,
       CAST(year(o_orderdate) AS INT) AS order_year,
       count(*) AS line_count,
       CAST(sum(TRY_CAST(round(l_extendedprice * 100) AS HUGEINT)
                * (100 - TRY_CAST(round(l_discount * 100) AS HUGEINT)))
            AS DECIMAL(38,0)) AS revenue_e4
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
WHERE l_returnflag <> 'R'
GROUP BY ALL
