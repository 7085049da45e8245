"""Jobs that remove incomplete trips and outliers and report on the dropped rows."""
