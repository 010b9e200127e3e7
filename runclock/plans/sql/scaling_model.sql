-- A coefficient is the slope of the time on what is left of its regressor once the other one has
-- been regressed out.
WITH timed AS (
    SELECT algo, nodes, net_s, 1 / nodes AS share
    FROM run_summary
    WHERE nodes > 0 AND net_s > 0
    QUALIFY count(DISTINCT nodes) OVER (PARTITION BY algo) >= 3
), fitted AS (
    SELECT algo, regr_slope(net_s, own_share) AS parallel_s,
           regr_slope(net_s, own_nodes) AS per_node_s,
           avg(net_s) - parallel_s * avg(share) - per_node_s * avg(nodes) AS serial_s
    FROM (
        SELECT *, share - nodes * regr_slope(share, nodes) OVER (PARTITION BY algo) AS own_share,
               nodes - share * regr_slope(nodes, share) OVER (PARTITION BY algo) AS own_nodes
        FROM timed
    )
    GROUP BY algo
)
SELECT algo, count(*) AS runs, serial_s, parallel_s, per_node_s,
       CASE WHEN min(net_s) < max(net_s) THEN
           1 - avg(pow(net_s - serial_s - parallel_s * share - per_node_s * nodes, 2))
               / var_pop(net_s)
       END AS r_squared,
       2 * max(nodes)::BIGINT AS next_nodes,
       serial_s + parallel_s / next_nodes + per_node_s * next_nodes AS predicted_s
FROM timed JOIN fitted USING (algo)
GROUP BY algo, serial_s, parallel_s, per_node_s
