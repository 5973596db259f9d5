"""Reports on hits, spend, actions and creatives, built on the cohort model."""
