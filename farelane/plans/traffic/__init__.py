"""Traffic queries covering trip times, routes and speeds."""
