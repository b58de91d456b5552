"""Statistical models for clustering, risk factors, forecasting and anomaly detection.

Models are fitted on Spark aggregates; NumPy only solves the few small matrices that result.
Fitting is deterministic, so a rerun produces the same model.
"""
