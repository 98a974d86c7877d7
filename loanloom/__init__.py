"""Credit-risk feature engineering, model selection and scoring on Apache Spark."""

__version__ = "0.1.0"
