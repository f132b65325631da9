"""Models for prices, rooms, categories, sellers and supply. Each is evaluated on held-out data."""
