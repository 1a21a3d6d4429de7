"""Readers of the raw inputs and the holdings snapshot sink."""
