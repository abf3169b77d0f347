SELECT count(*) AS trades, min(idx) FILTER (cumulative_share > 0.8) AS pareto_idx,
       pareto_idx / trades * 100 AS pareto_percent, pareto_idx + 1 AS trades_needed
FROM {{pareto}}
