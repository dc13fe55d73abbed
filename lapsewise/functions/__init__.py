"""Column expressions. All use Spark's built-in functions, and none triggers a job."""
