"""Jobs that encode categorical columns and compute their distributions."""
