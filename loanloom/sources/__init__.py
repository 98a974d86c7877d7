"""Schemas for the lender's source tables and readers for their input formats."""
