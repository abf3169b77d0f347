SELECT * FROM {{pareto}}
