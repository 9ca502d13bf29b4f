"""Readers for the shop's raw inputs, each with a declared schema."""
