"""Provider-agnostic DataFrame operators."""
