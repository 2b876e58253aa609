"""Business reports over the fact table and zone dimension, materialized or computed on demand.

Reports aggregate on integer keys first, then join names and labels to the much smaller result.
Date and hour attributes are derived directly from their keys, so no report joins those dimensions.
"""
