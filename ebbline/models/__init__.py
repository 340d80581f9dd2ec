"""Feature preprocessing, classifier training, scoring and model explanations."""
