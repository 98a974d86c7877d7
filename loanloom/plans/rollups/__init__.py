"""Jobs that each build a single feature block."""
