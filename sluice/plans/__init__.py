"""Domain models built from the generic operators."""
