SELECT b.*, coalesce(isfinite(seconds), false) AS usable,
       (SELECT count(*) FROM runs r WHERE r.algo = b.algo AND r.nodes = b.nodes) AS runs
FROM baseline b
