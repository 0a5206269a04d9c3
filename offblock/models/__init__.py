"""Features, regressors, tuning and evaluation of the arrival delay model."""
