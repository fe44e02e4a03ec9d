"""Models trained on purchase, ad and load test data."""
