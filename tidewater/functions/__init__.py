"""Column expressions and payload codecs used by the operators."""
