"""Column expressions shared across jobs. Nothing here triggers a Spark job."""
