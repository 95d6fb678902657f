"""Attendance: hours, punctuality, absences, projects and site uploads."""
