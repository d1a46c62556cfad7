"""Jobs over the dealership tables: each takes a SparkSession and the folder of the
source snapshot and returns its result as a DataFrame."""
