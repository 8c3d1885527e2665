"""Batch pipeline stages, each reading the persisted output of upstream stages."""
