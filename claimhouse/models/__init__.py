"""Statistical models for the insurance portfolio. Each is trained on Spark, saved, and loaded for scoring."""
