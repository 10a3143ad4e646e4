"""Models that impute missing data, trained and applied with Spark ML."""
