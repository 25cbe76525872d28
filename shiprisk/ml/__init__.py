"""Feature preparation, training, model comparison and scoring with MLlib."""
