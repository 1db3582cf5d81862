"""Reports on trapping and sampling effort by location and time."""
