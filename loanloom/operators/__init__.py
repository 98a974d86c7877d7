"""Generic DataFrame operators with no credit-specific logic."""
