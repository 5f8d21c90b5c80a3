"""Training, tuning, calibration, persistence, scoring and explanation of linear, forest and boosted risk models."""
