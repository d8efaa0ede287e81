"""Production models: split, feature preparation and the candidate regressors."""
