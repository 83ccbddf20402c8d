"""Jobs that maintain the lakehouse tables. Each takes the lakehouse as its first argument and is safe to rerun."""
