"""Machine learning models for trips and zones.

Each model is fitted on counts and sums aggregated in a single pass over the training trips.
"""
