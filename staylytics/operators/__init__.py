"""DataFrame -> DataFrame operators over the hotel tables."""
