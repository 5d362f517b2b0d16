"""Tests for the corpus operators. All texts, chat turns and PII are synthetic."""
