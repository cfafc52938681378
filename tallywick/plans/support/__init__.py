"""Reports and predictions for the support team."""
