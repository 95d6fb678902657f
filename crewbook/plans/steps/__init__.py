"""Run each data preparation step in isolation to inspect its effect on the raw tables."""
