"""Skew-resistant DataFrame operators that bound task size when the data has hot keys."""
