"""Model inputs, classifiers, tuning and explanations."""
