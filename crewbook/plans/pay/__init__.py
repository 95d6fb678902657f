"""Pay: reconciliation, averages, components and cost reports."""
