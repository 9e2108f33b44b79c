"""Reusable DataFrame-to-DataFrame operators: cleansing rules, dense
surrogate keys, group ranking and data-quality checks."""
