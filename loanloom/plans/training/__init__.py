"""Jobs that train, tune and apply models."""
