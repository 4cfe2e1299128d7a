"""Statistical models for training on and scoring the fact data."""
