"""Model training, scoring, validation, tuning and clustering built on MLlib."""
