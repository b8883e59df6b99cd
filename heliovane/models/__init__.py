"""Fitting, saving and scoring of forecast models."""
