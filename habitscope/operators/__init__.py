"""Reusable DataFrame transforms: chart shaping, descriptive statistics, box plots and scatter moments."""
