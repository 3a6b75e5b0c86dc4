"""Model fitting, tuning and evaluation on MLlib."""
