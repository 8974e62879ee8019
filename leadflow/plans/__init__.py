"""Jobs: each takes a SparkSession and the folder holding the input tables, runs its
steps (including the table writes it owns) and returns its result as a DataFrame."""
