"""Default run parameters for the 2026 cycle, used when a Python caller omits them.

CLI commands that publish ignore these dates: they default to today or require an explicit period.
"""

from datetime import date

# The January run, which reports on the previous calendar year.
RUN_DATE = date(2026, 1, 15)
# The year-end run, which computes levies on advances from the same calendar year.
LEVY_RUN_DATE = date(2026, 12, 31)
# Debts due before this date count as overdue.
ARREARS_CUT_OFF = date(2026, 7, 1)
# Instalments due on or after this date are too recent to classify as good or bad.
MATURITY_CUT_OFF = date(2026, 12, 1)
# The building-fee period being closed (YYYYMM) and its exchange rate in pesos per UF.
FEE_PERIOD = 202605
UF_VALUE = 29_509
