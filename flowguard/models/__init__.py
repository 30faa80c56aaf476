"""Training, persistence and inference for the scaler and models."""
