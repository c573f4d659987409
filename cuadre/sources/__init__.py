"""Read source tables and publish output tables."""
