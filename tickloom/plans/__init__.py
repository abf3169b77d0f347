"""Query plan helpers that avoid single-task bottlenecks in global ordering, skewed joins and as-of joins."""
