"""Predictive models that complement the rules. Spark builds features; MLlib fits on all rows."""
