"""Tests for the corpus operators. All texts, addresses, numbers and secrets are synthetic."""
