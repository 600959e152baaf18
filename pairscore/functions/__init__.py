"""Native column expressions used by the operators."""
