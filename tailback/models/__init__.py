"""Models trained on the data, each with an evaluation metric."""
