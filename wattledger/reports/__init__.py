"""Read-only reports on plants, hourly prices, forward curves and the financial model."""
