"""Training, scoring and evaluation for the churn and player segmentation models."""
