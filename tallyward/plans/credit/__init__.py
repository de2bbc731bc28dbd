"""Credit risk: portfolio analytics, per-applicant features and default prediction models."""
