"""Reusable DataFrame operators: scoping, snapshot collapse, calendars, rankings."""
