"""Feature encoding, model training, calibration and the persisted scoring model."""
