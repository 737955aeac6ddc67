"""The two-tower rating model: training, tuning, scoring, and the analysis of logged training runs."""
