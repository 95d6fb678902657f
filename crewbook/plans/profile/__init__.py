"""The employee profile, which joins all subject areas, and the monthly panel."""
