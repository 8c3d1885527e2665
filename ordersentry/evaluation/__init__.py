"""Metrics, thresholds and rankings computed from score tables."""
