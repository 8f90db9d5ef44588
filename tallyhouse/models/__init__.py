"""Predictive models for learners, payments and revenue, each evaluated on out-of-time data."""
