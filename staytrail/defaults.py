"""Default parameter values for the predefined queries."""

from datetime import date

# Run date of the daily jobs, which process the previous day.
AS_OF = date(2025, 5, 1)

# Historical as-of date for training the backtest model.
BACKTEST_AS_OF = date(2025, 4, 1)

# Year covered by the calendar report.
CALENDAR_YEAR = 2025

# This hotel accounts for so many purchases that it is excluded when analysing the others.
FLAGSHIP_HOTEL = "Velmara Tide House"
