"""Training, validating, explaining and evaluating the readmission models."""
