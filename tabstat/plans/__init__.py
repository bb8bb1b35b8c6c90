"""Domain jobs built from the operators; each takes (spark, folder of tables, ...) and returns a DataFrame."""
