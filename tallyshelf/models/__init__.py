"""Small statistical models that are fitted and applied with DataFrame aggregations."""
