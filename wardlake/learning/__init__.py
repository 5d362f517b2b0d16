"""Plausibility limits, imputation values, risk models and clusters learned from the cohort."""
