"""Star schema views, reports and analyses. Each takes a ``Star`` and returns a DataFrame."""
