"""Load, update and report on a shop's catalogue, sales and stock records with PySpark."""
