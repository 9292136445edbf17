"""Column expressions shared by the feature recipes, preprocessing and reports."""
