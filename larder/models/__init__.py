"""Models trained on the catalog and their evaluation metrics."""
