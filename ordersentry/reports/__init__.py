"""Data-quality, profile, label and segment reports."""
