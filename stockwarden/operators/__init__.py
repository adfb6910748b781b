"""Feed-agnostic DataFrame operators that handle data skew."""
