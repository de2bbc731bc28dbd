"""Transaction monitoring: detection rules, alert publishing jobs, alert review and rule tuning."""
