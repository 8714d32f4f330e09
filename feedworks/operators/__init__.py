"""Feed-agnostic DataFrame operators."""
