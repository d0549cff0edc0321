"""A Spark warehouse that turns raw JSON into typed listening-history tables and reports."""
