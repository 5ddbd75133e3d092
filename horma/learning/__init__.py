"""Machine learning models trained on the sales and purchasing history."""
