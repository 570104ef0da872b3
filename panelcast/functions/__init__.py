"""Column-level helpers: exact rounding, text folding, trigrams and scalable ranking."""
