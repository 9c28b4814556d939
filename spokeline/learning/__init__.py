"""Trip duration and demand models: training, tuning, scoring and evaluation."""
