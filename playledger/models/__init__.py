"""Models of player behaviour and campaign performance.

Spark pre-aggregates the input, for example into weighted distinct examples or daily totals, so
the cost of fitting does not grow with the number of players or reports.
"""
