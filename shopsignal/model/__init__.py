"""Training, registration and scoring for the purchase model."""
