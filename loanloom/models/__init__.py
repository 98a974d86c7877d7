"""Training, model selection and scoring with MLlib's distributed learners."""
