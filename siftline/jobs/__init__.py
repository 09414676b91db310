"""Batch jobs with side effects: load, train, predict and pack."""
