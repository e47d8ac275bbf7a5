"""Whole jobs composed from the operators: silver, the mart, history, deltas and reports."""
