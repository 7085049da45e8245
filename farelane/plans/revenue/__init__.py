"""Revenue over time. Refunds, duplicates and outliers are included unless a job states otherwise."""
