"""Demand models on Spark ML: training, evaluation, forecasting and a versioned model store."""
