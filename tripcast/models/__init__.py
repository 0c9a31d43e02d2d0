"""Feature selection, classifier training and validation, and user scoring."""
