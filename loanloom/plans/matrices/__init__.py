"""Jobs that build and analyze the feature matrices."""
