"""Parsing, feature extraction and validation rules for each provider. All support batch and streaming input."""
