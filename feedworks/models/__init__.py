"""Models trained on the feeds: fraud scoring, count forecasting and message volume baselines."""
