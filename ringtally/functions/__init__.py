"""Business rules as native Spark column expressions."""
