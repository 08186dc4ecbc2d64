"""Machine learning models trained on the event history, with their evaluation metrics."""
