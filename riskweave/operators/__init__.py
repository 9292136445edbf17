"""DataFrame operators: rollups, feature recipes, profiling, preprocessing, models, explanations."""
