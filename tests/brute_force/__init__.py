"""Brute-force Python reference implementations of the operators, used to compute expected test results."""
