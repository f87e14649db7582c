"""Training, persistence, scoring, comparison and tuning of logistic regression and random forest models."""
