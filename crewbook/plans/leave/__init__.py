"""Leave data: summaries, notice periods, remarks and the holiday calendar."""
