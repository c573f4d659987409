"""Solve for the effective annual rate of a payment schedule using native Spark expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365
# Annual factors above this limit, or below its reciprocal, are returned as null.
MAX_FACTOR = 1e100

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-11


def annual_factor(amount: Column, payments: Column) -> Column:
    """Return one plus the rate that discounts ``payments`` to a positive ``amount``, or null.

    Each payment has a positive ``value`` and is due in a positive number of ``years``. The log of
    the present value is convex and decreasing in the log of the factor, so Newton's method
    converges to the unique root from any initial guess, typically in five iterations.
    """

    def newton_step(state: Column) -> Column:
        log_factor = state["force"]
        # Discount relative to the most heavily weighted payment to avoid overflowing a double.
        anchor = F.when(log_factor > 0, state["first"]).otherwise(state["last"])

        def accumulate_payment(acc: Column, payment: Column) -> Column:
            discounted_value = payment["value"] * F.exp(
                log_factor * (anchor - payment["years"])
            )
            return F.array(
                acc[0] + discounted_value, acc[1] + discounted_value * payment["years"]
            )

        def compute_delta(sums: Column) -> Column:
            return (F.log(sums[0] / amount) - log_factor * anchor) * sums[0] / sums[1]

        def update_state(sums: Column) -> Column:
            converged = F.abs(compute_delta(sums)) <= _TOLERANCE * (
                1 + F.abs(log_factor)
            )
            return state.withField("force", log_factor + compute_delta(sums)).withField(
                "done", converged
            )

        return F.aggregate(
            payments, F.lit([0.0, 0.0]), accumulate_payment, update_state
        )

    def extract_factor(state: Column) -> Column:
        convergence_error = F.raise_error("an effective rate did not settle")
        log_factor = F.when(state["done"], state["force"]).otherwise(convergence_error)
        return F.when(F.abs(log_factor) <= math.log(MAX_FACTOR), F.exp(log_factor))

    initial_state = F.struct(
        F.lit(0.0).alias("force"),
        F.lit(False).alias("done"),
        F.array_min(payments["years"]).alias("first"),
        F.array_max(payments["years"]).alias("last"),
    )
    factor = F.aggregate(
        F.array_repeat(F.lit(0), _MAX_ITERATIONS),
        initial_state,
        lambda state, _: F.when(state["done"], state).otherwise(newton_step(state)),
        extract_factor,
    )
    return F.when((amount > 0) & (F.size(payments) > 0), factor)
