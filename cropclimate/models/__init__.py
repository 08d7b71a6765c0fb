"""Fitting and scoring for statistical models."""
