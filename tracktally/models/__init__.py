"""Predictive models fitted on historical data, with predictions returned alongside actuals."""
