"""Feature preparation, random forests and the calibrated churn model, built on MLlib."""
