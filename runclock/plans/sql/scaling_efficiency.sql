SELECT *, min(nodes) OVER (PARTITION BY algo) AS base_nodes,
       arg_min(median_s, nodes) OVER (PARTITION BY algo) / median_s AS speedup,
       speedup * base_nodes / nodes AS efficiency, median_s * nodes AS node_seconds
FROM (
    SELECT algo, nodes, count(*) AS runs, median(net_s) AS median_s
    FROM run_summary
    WHERE nodes > 0 AND net_s > 0
    GROUP BY ALL
)
