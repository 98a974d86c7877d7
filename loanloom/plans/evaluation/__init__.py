"""Jobs that assign cross-validation folds and evaluate the ranking performance of scores."""
