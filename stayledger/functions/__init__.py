"""Column expressions. All use Spark built-in functions and also work on streaming DataFrames."""
