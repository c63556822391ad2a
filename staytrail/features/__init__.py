"""Feature engineering for visitor data: labelled datasets, statistics, encoding, splits and oversampling."""
