"""Graph analytics on zones connected by trips, and on trips chained into cab runs.

The zone jobs scan the trips once, aggregate them per route, and run iterative joins on the result.
"""
