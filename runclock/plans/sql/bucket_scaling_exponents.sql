SELECT algo, bucket, count(*) AS runs, count(DISTINCT nodes) AS sizes,
       regr_slope(ln(seconds), ln(nodes)) AS exponent,
       exp(regr_intercept(ln(seconds), ln(nodes))) AS one_node_s
FROM sized_breakdown
WHERE seconds > 0 AND nodes > 0
GROUP BY ALL
HAVING sizes >= 2
