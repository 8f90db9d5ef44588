"""Business analytics built on the staging tables."""
