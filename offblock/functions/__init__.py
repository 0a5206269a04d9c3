"""Column expressions. All are built from native Spark functions and none can fail on dirty values."""
