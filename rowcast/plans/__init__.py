"""Analysis pipelines built from the generic operators and models."""
