"""Fitting, tuning and comparing classifiers with MLlib."""
