"""Column expressions shared by the jobs, plus the per-row image codec."""
