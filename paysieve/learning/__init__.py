"""Models trained on transaction data to tune the manually configured rules and detect fraud that they miss."""
