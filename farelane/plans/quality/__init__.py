"""Data quality checks on delivered files and loaded trips, beyond those applied during cleaning."""
