"""End-to-end batch jobs. Each job takes a folder of input tables and returns its result as a DataFrame."""
