"""Loan jobs: loyalty rewards, instalment deferrals and portfolio reporting."""
