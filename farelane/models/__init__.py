"""Statistical models of trips and revenue, all trained on aggregates without sampling."""
