"""Column expressions shared by the plans. All are native Spark expressions."""
