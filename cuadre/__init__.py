"""Rule-driven back-office jobs on Spark: rewards, deferrals, fines, levies and their audits."""

__version__ = "0.1.0"
