"""Model performance evaluation and feature drift monitoring."""
