"""Forecasting, scoring and clustering models trained on call data.

Each model is trained on data pre-aggregated in Spark, so training cost scales with the number of
queues rather than the number of calls.
"""
