"""Whole jobs: silver cleaning, gold modelling, reports and the daily run."""
