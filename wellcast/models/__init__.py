"""Tree ensembles for oil forecasting: training, persistence, evaluation and explainability."""
