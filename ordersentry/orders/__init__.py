"""Transform source tables into one row per order: grains, labels, histories and features."""
