"""Request and order scoring with a saved model, and prediction log monitoring."""
